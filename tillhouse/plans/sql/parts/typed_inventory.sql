-- Expects delivered(dataset, f, file_path, run_at).
SELECT
    f[1] AS channel_id, f[2] AS channel_desc, f[3] AS sku_id, try_cast(f[4] AS BIGINT) AS store_id,
    try_cast(f[5] AS DATE) AS inventory_date, try_cast(f[6] AS BIGINT) AS onhand_qty,
    try_cast(f[7] AS BIGINT) AS intransit_qty, try_cast(f[8] AS BIGINT) AS onorder_qty,
    try_cast(f[9] AS BIGINT) AS receipts_qty, try_cast(f[10] AS BIGINT) AS drop_ship_qty,
    file_path AS _source_file, run_at AS _loaded_at
FROM delivered
WHERE dataset = 'Inventory'
