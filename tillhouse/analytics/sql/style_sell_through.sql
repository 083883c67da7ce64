WITH entries AS (
    SELECT sku_id, date_trunc('week', transaction_date)::DATE AS week_start, units AS sold, 0 AS remaining
    FROM ${sale_lines}
    UNION ALL
    SELECT sku_id, date_trunc('week', inventory_date)::DATE AS week_start, 0, greatest(onhand_qty, 0)
    FROM ${stock_rows}
    QUALIFY inventory_date = max(inventory_date) OVER (PARTITION BY week_start)
)
SELECT
    style_id,
    week_start,
    sum(sold)::BIGINT AS units_sold,
    sum(remaining)::BIGINT AS closing_stock,
    100 * units_sold / nullif(units_sold + closing_stock, 0) AS sell_through_pct
FROM entries JOIN ${silver_product_full} USING (sku_id)
WHERE style_id IS NOT NULL AND week_start IS NOT NULL
GROUP BY style_id, week_start
