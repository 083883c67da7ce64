SELECT
    date_trunc('month', transaction_date)::DATE AS sales_month,
    department_code,
    lines.price_status,
    clearance_indicator,
    sum(units)::BIGINT AS units,
    sum(lines.revenue) AS revenue,
    sum(coalesce(discount_amount, 0)) AS discount,
    100 * discount / nullif(sum(lines.revenue) + discount, 0) AS discount_pct,
    100 * sum(lines.revenue - total_cost) / nullif(sum(lines.revenue) FILTER (total_cost IS NOT NULL), 0) AS margin_pct
FROM ${sale_lines} AS lines LEFT JOIN ${silver_product_full} USING (sku_id)
GROUP BY sales_month, department_code, lines.price_status, clearance_indicator
