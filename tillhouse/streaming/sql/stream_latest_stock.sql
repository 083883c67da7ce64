SELECT DISTINCT ON (channel_id, sku_id, store_id)
    channel_id,
    sku_id,
    store_id,
    inventory_date,
    onhand_qty,
    onhand_qty + intransit_qty + onorder_qty AS total_available_qty,
    if(onhand_qty = 0, 'OUT OF STOCK', if(onhand_qty < 5, 'LOW STOCK', 'IN STOCK')) AS stock_status,
    _loaded_at
FROM bronze_inventory
WHERE COLUMNS(['channel_id', 'sku_id', 'store_id', 'inventory_date']) IS NOT NULL
ORDER BY inventory_date DESC, _loaded_at DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
