-- A load changes a position's state only if it reaches the newest date seen so far.
WITH best AS (
    SELECT DISTINCT ON (channel_id, sku_id, store_id, _loaded_at) *
    FROM bronze_inventory
    WHERE COLUMNS(['channel_id', 'sku_id', 'store_id', 'inventory_date']) IS NOT NULL
    ORDER BY inventory_date DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
), states AS (
    FROM best
    QUALIFY inventory_date = max(inventory_date) OVER (PARTITION BY channel_id, sku_id, store_id ORDER BY _loaded_at)
)
SELECT
    channel_id, sku_id, store_id, _loaded_at, inventory_date,
    lag(onhand_qty) OVER (PARTITION BY channel_id, sku_id, store_id ORDER BY _loaded_at) AS previous_onhand_qty
FROM states
QUALIFY previous_onhand_qty > 0 AND onhand_qty = 0
