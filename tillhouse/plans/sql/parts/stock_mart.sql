-- Expects the Silver tables as inventory, store and product.
WITH places AS (SELECT store_id, store_name, city, region, country FROM store),
articles AS (SELECT sku_id, style_desc, division_desc, department_desc, brand FROM product)
SELECT
    inventory_date,
    store_id,
    places.* EXCLUDE (store_id),
    sku_id,
    articles.* EXCLUDE (sku_id),
    COLUMNS('^channel_'),
    COLUMNS('^(onhand|intransit|onorder|receipts|drop_ship)_qty'),
    onhand_qty + intransit_qty + onorder_qty AS total_available_qty,
    if(onhand_qty = 0, 'OUT OF STOCK', if(onhand_qty < 5, 'LOW STOCK', 'IN STOCK')) AS stock_status
FROM inventory LEFT JOIN places USING (store_id) LEFT JOIN articles USING (sku_id)
WHERE sku_id IS NOT NULL AND store_id IS NOT NULL
