WITH headers AS (
    SELECT file_path, [lower(field) FOR field IN fields] AS header FROM ${split_lines} WHERE is_header
)
SELECT
    file_path,
    dataset,
    len(header) AS header_fields,
    len(names) AS expected_fields,
    coalesce(array_to_string([name FOR name IN names IF name NOT IN header], ','), '') AS missing_columns,
    coalesce(array_to_string([name FOR name IN header IF name NOT IN names], ','), '') AS extra_columns,
    header = names AS header_matches
FROM headers JOIN ${classified_files} USING (file_path) JOIN ${declared_columns} USING (dataset)
