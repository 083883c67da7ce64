SELECT
    row_number() OVER (ORDER BY run_timestamp DESC, run_id DESC) AS recency,
    run_id, run_timestamp, run_type, status, store_rows, product_rows
FROM run_log
QUALIFY recency <= 5
