SELECT
    channel_id, sku_id, store_id, inventory_date,
    count(*) AS copies,
    count(DISTINCT _loaded_at) AS loads,
    count(DISTINCT [onhand_qty, intransit_qty, onorder_qty, receipts_qty, drop_ship_qty]) AS variants,
    if(channel_id IS NULL OR sku_id IS NULL OR store_id IS NULL OR inventory_date IS NULL, loads, 1) AS silver_copies
FROM bronze_inventory
GROUP BY channel_id, sku_id, store_id, inventory_date
HAVING copies > 1
