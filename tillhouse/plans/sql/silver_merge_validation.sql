WITH batched_lines AS (
    SELECT *, CASE WHEN _loaded_at >= TIMESTAMP '2026-02-01' THEN _loaded_at END AS batch FROM bronze_transactions
), batched_stock AS (
    SELECT *, CASE WHEN _loaded_at >= TIMESTAMP '2026-02-01' THEN _loaded_at END AS batch FROM bronze_inventory
), line_versions (stage, entry) AS (
    (WITH loaded_transactions AS (FROM batched_lines WHERE batch IS NULL) SELECT 'before', t FROM ${cleaned_transactions} t)
    UNION ALL (WITH loaded_transactions AS (FROM batched_lines) SELECT 'after', t FROM ${cleaned_transactions} t)
    UNION ALL SELECT 'rebuilt', t FROM ${silver_transactions_full} t
), stock_versions (stage, entry) AS (
    (WITH loaded_inventory AS (FROM batched_stock WHERE batch IS NULL) SELECT 'before', t FROM ${cleaned_inventory} t)
    UNION ALL (WITH loaded_inventory AS (FROM batched_stock) SELECT 'after', t FROM ${cleaned_inventory} t)
    UNION ALL SELECT 'rebuilt', t FROM ${silver_inventory_full} t
), entries (table_name, stage, whole, business_date, key_parts) AS (
    SELECT 'transactions', stage, to_json(entry), entry.transaction_date, [entry.transaction_id, entry.line_id::VARCHAR]
    FROM line_versions
    UNION ALL
    SELECT
        'inventory', stage, to_json(entry), entry.inventory_date,
        [entry.channel_id, entry.sku_id, entry.store_id::VARCHAR, entry.inventory_date::VARCHAR]
    FROM stock_versions
), marked AS (
    SELECT
        *,
        bool_or(stage = 'rebuilt') OVER (PARTITION BY whole) AND row_number() OVER (PARTITION BY whole, stage) = 1 AS due,
        row_number() OVER (PARTITION BY table_name, stage, key_parts) = 2 AS first_repeat
    FROM entries
), checks (table_name, stage, pending_rows) AS (
    SELECT 'transactions', 'before', count(batch) FROM batched_lines
    UNION ALL SELECT 'inventory', 'before', count(batch) FROM batched_stock
    UNION ALL SELECT unnest(['transactions', 'inventory']), 'after', 0
), rebuilt AS (
    SELECT table_name, count(*) AS wanted_rows FROM entries WHERE stage = 'rebuilt' GROUP BY ALL
)
SELECT
    table_name,
    stage,
    count(whole) AS row_count,
    max(business_date) AS latest_date,
    pending_rows,
    count(*) FILTER (first_repeat) AS repeated_keys,
    coalesce(wanted_rows, 0) - count(*) FILTER (due) AS missing_rows,
    count(*) FILTER (NOT due) AS surplus_rows,
    pending_rows + missing_rows + count(*) FILTER (NOT due AND list_count(key_parts) = len(key_parts)) = 0 AS passed
FROM checks LEFT JOIN rebuilt USING (table_name) LEFT JOIN marked USING (table_name, stage)
GROUP BY table_name, stage, pending_rows, wanted_rows
