-- The data lines of all loadable files, judged with their fields in file order.
WITH records AS (
    FROM ${split_lines} JOIN ${classified_files} USING (file_path) WHERE NOT is_header AND line_text <> ''
)
FROM ${judged_records}
