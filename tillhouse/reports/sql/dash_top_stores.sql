WITH stores AS (
    SELECT
        lpad(store_id, 3, '0') AS store_code,
        min(store_name) AS store_name,
        sum(total_revenue) AS total_revenue,
        sum(total_units_sold)::BIGINT AS total_units_sold
    FROM ${gold_daily_sales_summary}
    WHERE store_id IS NOT NULL
    GROUP BY store_code
)
SELECT row_number() OVER (ORDER BY round(total_revenue, 2) DESC, store_code) AS store_rank, *
FROM stores
QUALIFY store_rank <= 10
