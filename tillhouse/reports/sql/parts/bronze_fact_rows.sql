-- Both Bronze facts, with the parts of their keys as a list.
SELECT
    'transactions' AS table_name, [transaction_id, line_id::VARCHAR] AS key_parts,
    transaction_date AS business_date, _loaded_at
FROM bronze_transactions
UNION ALL
SELECT 'inventory', [channel_id, sku_id, store_id::VARCHAR, inventory_date::VARCHAR], inventory_date, _loaded_at
FROM bronze_inventory
