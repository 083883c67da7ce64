WITH product AS ${silver_product_full},
stock AS (SELECT *, date_trunc('month', inventory_date)::DATE AS sales_month FROM ${stock_rows}),
months AS (SELECT sales_month, count(DISTINCT inventory_date) AS stock_days FROM stock GROUP BY ALL),
entries (sales_month, department_code, held, cost, profit) AS (
    SELECT sales_month, department_code, greatest(onhand_qty, 0) * coalesce(unit_cost, 0), 0, 0
    FROM stock LEFT JOIN product USING (sku_id)
    UNION ALL
    SELECT date_trunc('month', transaction_date)::DATE, department_code, 0, total_cost, revenue - total_cost
    FROM ${sale_lines} LEFT JOIN product USING (sku_id)
    WHERE transaction_date IS NOT NULL AND total_cost IS NOT NULL
)
SELECT
    sales_month,
    department_code,
    sum(held) / max(stock_days) AS average_stock_cost,
    sum(cost) AS cost_of_sales,
    sum(profit) AS gross_profit,
    cost_of_sales / nullif(average_stock_cost, 0) AS turns,
    gross_profit / nullif(average_stock_cost, 0) AS profit_per_stock_euro
FROM entries LEFT JOIN months USING (sales_month)
GROUP BY sales_month, department_code
