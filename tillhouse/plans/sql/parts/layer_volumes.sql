-- Expects the four loaded_ tables. The size of every table that is built from them.
WITH transactions AS ${cleaned_transactions},
inventory AS ${cleaned_inventory},
product AS ${cleaned_product},
store AS ${cleaned_store},
entries (layer, table_name, business_date, units) AS (
    SELECT 'bronze', 'transactions', transaction_date, quantity_sold FROM loaded_transactions
    UNION ALL SELECT 'bronze', 'inventory', inventory_date, onhand_qty FROM loaded_inventory
    UNION ALL SELECT 'bronze', 'product', NULL, NULL FROM loaded_product
    UNION ALL SELECT 'bronze', 'store', NULL, NULL FROM loaded_store
    UNION ALL SELECT 'silver', 'transactions', transaction_date, quantity_sold FROM transactions
    UNION ALL SELECT 'silver', 'inventory', inventory_date, onhand_qty FROM inventory
    UNION ALL SELECT 'silver', 'product', NULL, NULL FROM product
    UNION ALL SELECT 'silver', 'store', NULL, NULL FROM store
    UNION ALL SELECT 'gold', 'daily_sales_summary', transaction_date, total_units_sold FROM ${sales_mart}
    UNION ALL SELECT 'gold', 'product_sales_performance', transaction_date, total_units_sold FROM ${product_mart}
    UNION ALL SELECT 'gold', 'inventory_health', inventory_date, onhand_qty FROM ${stock_mart}
), stored (layer, table_name) AS (
    SELECT 'bronze', unnest(['transactions', 'inventory', 'product', 'store'])
    UNION ALL SELECT 'silver', unnest(['transactions', 'inventory', 'product', 'store'])
    UNION ALL SELECT 'gold', unnest(['daily_sales_summary', 'product_sales_performance', 'inventory_health'])
)
SELECT
    layer, table_name, count(entries.layer) AS row_count, max(business_date) AS latest_date, sum(units)::BIGINT AS units
FROM stored LEFT JOIN entries USING (layer, table_name)
GROUP BY ALL
