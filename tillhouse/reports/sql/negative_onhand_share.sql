SELECT
    count(*) AS total_rows,
    count(*) FILTER (onhand_qty < 0) AS negative_rows,
    100 * negative_rows / nullif(total_rows, 0) AS negative_pct,
    count(DISTINCT sku_id) FILTER (onhand_qty < 0) AS affected_skus,
    count(DISTINCT store_id) FILTER (onhand_qty < 0) AS affected_stores
FROM ${silver_inventory_full}
