WITH counts AS (
    SELECT
        *,
        min(onhand_qty) OVER (PARTITION BY channel_id, sku_id, store_id ORDER BY inventory_date DESC) AS least_since
    FROM ${stock_rows}
), latest AS (
    SELECT
        *,
        min(inventory_date) FILTER (least_since > 0) OVER (PARTITION BY channel_id, sku_id, store_id) AS stocked_since
    FROM counts
    QUALIFY inventory_date = max(inventory_date) OVER ()
), idle AS (
    SELECT
        channel_id, sku_id, store_id, onhand_qty,
        max(transaction_date) FILTER (units > 0 AND transaction_date <= inventory_date) AS last_sold,
        inventory_date - greatest(stocked_since, last_sold) AS idle_days
    FROM latest LEFT JOIN ${sale_lines} USING (channel_id, sku_id, fulfilling_code)
    WHERE onhand_qty > 0
    GROUP BY channel_id, sku_id, store_id, onhand_qty, inventory_date, stocked_since
)
SELECT idle.*, onhand_qty * unit_cost AS cost_value
FROM idle LEFT JOIN ${silver_product_full} USING (sku_id)
WHERE idle_days >= 56
