-- Every line of every listed file, cut into unquoted fields.
SELECT
    file_path,
    line_text,
    line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)
    ] AS fields
FROM landing_lines SEMI JOIN landing_files USING (file_path)
