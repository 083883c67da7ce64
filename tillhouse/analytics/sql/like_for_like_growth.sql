WITH months AS (
    SELECT store_id, region, date_trunc('month', transaction_date)::DATE AS sales_month, sum(revenue) AS revenue
    FROM ${sale_lines} JOIN ${silver_store_full} ON store_code = lpad(store_id::VARCHAR, 3, '0')
    WHERE perimeter = 'LFL'
    GROUP BY ALL
)
SELECT
    this.region,
    this.sales_month,
    count(*) AS stores,
    sum(this.revenue) AS revenue,
    sum(previous.revenue) AS previous_revenue,
    100 * sum(this.revenue) / nullif(previous_revenue, 0) AS growth_index
FROM months AS this
JOIN months AS previous
    ON this.store_id = previous.store_id AND this.sales_month = previous.sales_month + INTERVAL 1 MONTH
GROUP BY this.region, this.sales_month
