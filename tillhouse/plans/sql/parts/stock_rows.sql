-- The current inventory rows with a complete key and a known quantity.
SELECT *, lpad(store_id::VARCHAR, 3, '0') AS fulfilling_code
FROM ${silver_inventory_full}
WHERE COLUMNS(['channel_id', 'sku_id', 'store_id', 'inventory_date', 'onhand_qty']) IS NOT NULL
