WITH lineage (table_name, _source_file, _loaded_at) AS (
    SELECT 'TRANSACTIONS', _source_file, _loaded_at FROM bronze_transactions
    UNION ALL SELECT 'INVENTORY', _source_file, _loaded_at FROM bronze_inventory
    UNION ALL SELECT 'PRODUCT', _source_file, _loaded_at FROM bronze_product
    UNION ALL SELECT 'STORE', _source_file, _loaded_at FROM bronze_store
)
SELECT
    table_name,
    count(_loaded_at) AS row_count,
    count(DISTINCT _source_file) AS files,
    count(DISTINCT _loaded_at) AS loads,
    max(_loaded_at) AS last_loaded_at
FROM (VALUES ('TRANSACTIONS'), ('INVENTORY'), ('PRODUCT'), ('STORE')) AS stored (table_name)
LEFT JOIN lineage USING (table_name)
GROUP BY table_name
