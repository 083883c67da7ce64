-- Expects the Silver facts as transactions and inventory, and both loaded_ dimensions. The three marts in one table.
WITH product AS ${cleaned_product},
store AS ${cleaned_store},
marts AS (
    SELECT 'daily_sales_summary' AS mart, transaction_date AS business_date, total_units_sold AS units, *
    FROM ${sales_mart}
    UNION ALL BY NAME
    SELECT 'product_sales_performance' AS mart, transaction_date AS business_date, total_units_sold AS units, *
    FROM ${product_mart}
    UNION ALL BY NAME
    SELECT 'inventory_health' AS mart, inventory_date AS business_date, onhand_qty AS units, * FROM ${stock_mart}
)
SELECT
    mart, business_date, store_id, sku_id, channel_id, store_name, city, region, country, store_type, style_desc,
    division_desc, department_desc, class_desc, brand, product_status, color_desc, size, units, total_revenue
FROM marts
