SELECT
    (3 - grouping(division_desc) - grouping(department_desc) - grouping(class_desc))::BIGINT AS hierarchy_level,
    division_desc, department_desc, class_desc,
    count(DISTINCT transaction_id) AS receipts,
    sum(units)::BIGINT AS units,
    sum(revenue) AS revenue,
    sum(total_cost) AS cost
FROM ${sale_lines} LEFT JOIN ${silver_product_full} USING (sku_id)
GROUP BY ROLLUP (division_desc, department_desc, class_desc)
HAVING count(*) > 0
