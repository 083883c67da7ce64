WITH weeks AS (
    SELECT sku_id, ln(sum(units)) AS log_units, ln(sum(revenue) / sum(units)) AS log_price
    FROM ${sale_lines}
    WHERE transaction_date IS NOT NULL AND units > 0 AND revenue > 0
    GROUP BY sku_id, date_trunc('week', transaction_date)
), centred AS (
    SELECT sku_id, log_price - avg(log_price) OVER own AS x, log_units - avg(log_units) OVER own AS y
    FROM weeks
    WINDOW own AS (PARTITION BY sku_id)
)
SELECT
    department_code,
    count(DISTINCT sku_id) AS skus,
    count(*) AS observations,
    if(sum(x * x) >= 0.000001, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred JOIN ${silver_product_full} USING (sku_id)
WHERE department_code IS NOT NULL
GROUP BY department_code
