SELECT
    file_path,
    layout,
    dataset,
    file_date,
    (SELECT count(*) FROM landing_lines WHERE landing_lines.file_path = files.file_path) AS line_count,
    file_path IN (
        SELECT _source_file FROM bronze_transactions
        UNION SELECT _source_file FROM bronze_inventory
        UNION SELECT _source_file FROM bronze_product
        UNION SELECT _source_file FROM bronze_store
    ) AS already_loaded
FROM ${classified_files} AS files
