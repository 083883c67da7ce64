SELECT
    file_path,
    dataset,
    count(line_text) AS data_lines,
    count(*) FILTER (readable) AS loaded_lines,
    count(*) FILTER (NOT readable) AS rejected_lines,
    count(*) FILTER (len(fields) < len(names)) AS short_lines,
    count(*) FILTER (len(fields) > len(names)) AS long_lines
FROM ${classified_files} LEFT JOIN ${positional_records} USING (file_path, dataset)
WHERE dataset IS NOT NULL
GROUP BY file_path, dataset
