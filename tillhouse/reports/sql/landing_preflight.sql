WITH run AS (
    SELECT (max(arrived_at) + INTERVAL 330 MINUTE)::DATE AS run_date FROM landing_files HAVING count(*) > 0
), sizes (dataset, is_fact, rows_before) AS (
    SELECT 'Transactions', true, count(*) FROM bronze_transactions
    UNION ALL SELECT 'Inventory', true, count(*) FROM bronze_inventory
    UNION ALL SELECT 'Product', false, count(*) FROM bronze_product
    UNION ALL SELECT 'Store', false, count(*) FROM bronze_store
), seen AS (
    SELECT
        dataset,
        file_path,
        file_path = format('{}/{}/{}_{}.csv', run_date, dataset, dataset, strftime(run_date, '%Y%m%d')) AS of_the_day,
        CASE dataset
            WHEN 'Transactions' THEN file_path NOT IN (SELECT _source_file FROM bronze_transactions)
            WHEN 'Inventory' THEN file_path NOT IN (SELECT _source_file FROM bronze_inventory)
            ELSE of_the_day
        END AS due
    FROM ${classified_files}, run
    WHERE layout = 'daily' AND arrived_at <= run_date + INTERVAL 7 HOUR
), figures AS (
    SELECT
        dataset,
        count(*) FILTER (of_the_day) > 0 AS day_file_present,
        count(*) FILTER (due) AS files_due,
        count(*) FILTER (due AND NOT header_matches) AS bad_headers,
        coalesce(sum(loaded_lines) FILTER (due), 0)::BIGINT AS loaded_lines,
        coalesce(sum(rejected_lines) FILTER (due), 0)::BIGINT AS rejected_lines
    FROM sizes
    LEFT JOIN seen USING (dataset)
    LEFT JOIN ${file_header_check} USING (dataset, file_path)
    LEFT JOIN ${load_reject_report} USING (dataset, file_path)
    GROUP BY dataset
)
SELECT
    dataset,
    run_date,
    figures.* EXCLUDE (dataset),
    CASE WHEN loaded_lines = 0 THEN 'KEEP' WHEN is_fact THEN 'APPEND' ELSE 'REPLACE' END AS action,
    rows_before,
    loaded_lines + if(action = 'REPLACE', 0, rows_before) AS rows_after
FROM figures JOIN sizes USING (dataset), run
