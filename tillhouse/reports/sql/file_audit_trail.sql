WITH delivered (table_name, _source_file, _loaded_at, bronze_rows) AS (
    SELECT 'transactions', _source_file, _loaded_at, count(*) FROM bronze_transactions GROUP BY ALL
    UNION ALL SELECT 'inventory', _source_file, _loaded_at, count(*) FROM bronze_inventory GROUP BY ALL
    UNION ALL SELECT 'product', _source_file, _loaded_at, count(*) FROM bronze_product GROUP BY ALL
    UNION ALL SELECT 'store', _source_file, _loaded_at, count(*) FROM bronze_store GROUP BY ALL
), survivors (table_name, _source_file, _loaded_at, flags, in_mart) AS (
    SELECT
        'transactions', _source_file, _loaded_at, [*COLUMNS('^dq_')],
        transaction_id IS NOT NULL AND quantity_sold >= 0 AND total_extended_line_amount >= 0
    FROM ${silver_transactions_full}
    UNION ALL
    SELECT 'inventory', _source_file, _loaded_at, [*COLUMNS('^dq_')], sku_id IS NOT NULL AND store_id IS NOT NULL
    FROM ${silver_inventory_full}
    UNION ALL SELECT 'product', _source_file, _loaded_at, [*COLUMNS('^dq_')], NULL FROM ${silver_product_full}
    UNION ALL SELECT 'store', _source_file, _loaded_at, [*COLUMNS('^dq_')], NULL FROM ${silver_store_full}
), logged AS (
    SELECT DISTINCT ON (table_name, _source_file, _loaded_at)
        table_name, _source_file, _loaded_at, run_id, run_type, status, bronze_rows
    FROM delivered LEFT JOIN run_log ON run_timestamp >= _loaded_at AND run_timestamp::DATE = _loaded_at::DATE
    ORDER BY run_timestamp, run_id
)
SELECT
    logged.*,
    count(flags) AS silver_rows,
    count(*) FILTER ('FAIL' IN flags) AS flagged_rows,
    CASE WHEN table_name IN ('transactions', 'inventory') THEN count(*) FILTER (in_mart) END AS mart_rows
FROM logged LEFT JOIN survivors USING (table_name, _source_file, _loaded_at)
GROUP BY table_name, _source_file, _loaded_at, run_id, run_type, status, bronze_rows
