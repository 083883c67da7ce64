-- Expects the Silver tables as transactions and product.
WITH lines AS (
    SELECT *, quantity_sold AS units, total_extended_line_amount AS revenue
    FROM transactions
    WHERE transaction_id IS NOT NULL AND units >= 0
), articles AS (
    SELECT sku_id, style_desc, division_desc, department_desc, class_desc, brand, product_status, color_desc, size
    FROM product
)
SELECT
    transaction_date,
    sku_id,
    articles.* EXCLUDE (sku_id),
    count(DISTINCT transaction_id) AS total_transactions,
    sum(units)::BIGINT AS total_units_sold,
    sum(revenue) AS total_revenue,
    sum(lines.total_cost) AS total_cost,
    sum(revenue) - sum(lines.total_cost) AS gross_profit,
    sum(discount_amount) AS total_discount,
    avg(discount_amount) AS avg_discount
FROM lines LEFT JOIN articles USING (sku_id)
GROUP BY ALL
