WITH copies (table_name, key_parts, _loaded_at, _source_file, content) AS (
    SELECT 'transactions', json_array(transaction_id, line_id), _loaded_at, _source_file,
        json_array(*COLUMNS(* EXCLUDE (_source_file)))
    FROM bronze_transactions
    UNION ALL
    SELECT 'inventory', json_array(channel_id, sku_id, store_id, inventory_date), _loaded_at, _source_file,
        json_array(*COLUMNS(* EXCLUDE (_source_file)))
    FROM bronze_inventory
    UNION ALL
    SELECT 'product', json_array(sku_id), _loaded_at, _source_file, json_array(*COLUMNS(* EXCLUDE (_source_file)))
    FROM bronze_product
    UNION ALL
    SELECT 'store', json_array(store_id), _loaded_at, _source_file, json_array(*COLUMNS(* EXCLUDE (_source_file)))
    FROM bronze_store
), newest AS (
    SELECT *, rank() OVER (PARTITION BY table_name, key_parts ORDER BY _loaded_at DESC, _source_file DESC) AS place
    FROM copies
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY table_name, key_parts)
), per_key AS (
    SELECT
        table_name,
        count(*) AS newest_rows,
        count(DISTINCT content) AS variants,
        count(DISTINCT content) FILTER (place = 1) AS variants_in_last_file
    FROM newest
    GROUP BY table_name, key_parts
)
SELECT
    table_name,
    count(newest_rows) AS total_keys,
    count(*) FILTER (newest_rows > 1) AS tied_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    count(*) FILTER (variants_in_last_file > 1) AS unresolved_keys
FROM (VALUES ('transactions'), ('inventory'), ('product'), ('store')) AS stored (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
