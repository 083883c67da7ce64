WITH latest AS (FROM ${stock_rows} QUALIFY inventory_date = max(inventory_date) OVER ()),
sizes AS (
    SELECT store_id, style_id, color_id, size, sum(onhand_qty) > 0 AS available
    FROM latest JOIN ${silver_product_full} USING (sku_id)
    WHERE style_id IS NOT NULL AND color_id IS NOT NULL AND size IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_id, style_id, color_id,
    count(*) AS sizes_carried,
    count(*) FILTER (available) AS sizes_available,
    string_agg(size, ',' ORDER BY size) FILTER (NOT available) AS missing_sizes
FROM sizes
GROUP BY store_id, style_id, color_id
HAVING bool_or(available) AND bool_or(NOT available)
