WITH closing AS (
    FROM ${stock_rows}
    QUALIFY inventory_date = max(inventory_date) OVER (PARTITION BY date_trunc('month', inventory_date))
)
SELECT
    inventory_date AS closing_date,
    store_id,
    division_desc,
    sum(onhand_qty)::BIGINT AS units,
    sum(onhand_qty * coalesce(unit_cost, 0)) AS cost_value,
    sum(if(unit_cost IS NULL, onhand_qty, 0))::BIGINT AS unvalued_units
FROM closing LEFT JOIN ${silver_product_full} USING (sku_id)
WHERE onhand_qty > 0
GROUP BY ALL
