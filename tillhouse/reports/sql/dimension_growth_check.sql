SELECT
    run_id, run_timestamp, product_rows, store_rows,
    product_rows - lag(product_rows) OVER earlier AS product_change,
    store_rows - lag(store_rows) OVER earlier AS store_change,
    coalesce(
        2 * product_rows > 3 * min(product_rows) OVER earlier OR 2 * store_rows > 3 * min(store_rows) OVER earlier,
        false
    ) AS piling_up
FROM run_log
WHERE status = 'SUCCESS'
WINDOW earlier AS (ORDER BY run_timestamp, run_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
