WITH lines AS (
    FROM ${split_lines} JOIN ${classified_files} USING (file_path) WHERE layout = 'history' AND dataset = 'Store'
), headers AS (
    SELECT file_path, [lower(field) FOR field IN fields] AS header FROM lines WHERE is_header
), records AS (
    SELECT file_path, dataset, [fields[list_position(header, name)] FOR name IN names] AS fields
    FROM lines JOIN headers USING (file_path) JOIN ${declared_columns} USING (dataset)
    WHERE NOT is_header AND line_text <> ''
), delivered AS (
    SELECT *, NULL AS run_at FROM ${judged_records} WHERE readable
)
SELECT * EXCLUDE (_loaded_at) FROM ${typed_store}
