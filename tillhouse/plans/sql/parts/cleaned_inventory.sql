-- Expects loaded_inventory with a batch column. An incomplete key keeps one row per batch.
WITH kept AS (
    SELECT DISTINCT ON (
        channel_id, sku_id, store_id, inventory_date,
        if(channel_id IS NULL OR sku_id IS NULL OR store_id IS NULL OR inventory_date IS NULL, batch, NULL)
    ) * EXCLUDE (batch)
    FROM loaded_inventory
    ORDER BY _loaded_at DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    *,
    if(sku_id IS NOT NULL, 'PASS', 'FAIL') AS dq_sku_id,
    if(store_id IS NOT NULL, 'PASS', 'FAIL') AS dq_store_id,
    if(inventory_date IS NOT NULL, 'PASS', 'FAIL') AS dq_inventory_date,
    if(onhand_qty < 0, 'FAIL', 'PASS') AS dq_onhand_qty
FROM kept
