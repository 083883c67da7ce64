WITH tables AS (
    SELECT 'transactions' AS table_name, count(*) AS row_count, count(nullif(COLUMNS('^dq_'), 'PASS'))
    FROM ${silver_transactions_full}
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, count(*) AS row_count, count(nullif(COLUMNS('^dq_'), 'PASS'))
    FROM ${silver_inventory_full}
    UNION ALL BY NAME
    SELECT 'product' AS table_name, count(*) AS row_count, count(nullif(COLUMNS('^dq_'), 'PASS'))
    FROM ${silver_product_full}
    UNION ALL BY NAME
    SELECT 'store' AS table_name, count(*) AS row_count, count(nullif(COLUMNS('^dq_'), 'PASS'))
    FROM ${silver_store_full}
)
SELECT table_name, flag, row_count - failed AS passed, failed, 100 * failed / nullif(row_count, 0) AS failed_pct
FROM (UNPIVOT tables ON COLUMNS('^dq_') INTO NAME flag VALUE failed)
