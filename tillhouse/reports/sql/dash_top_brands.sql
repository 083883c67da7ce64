WITH brands AS (
    SELECT brand, sum(total_units_sold)::BIGINT AS total_units_sold, sum(total_revenue) AS total_revenue
    FROM ${gold_product_sales_performance}
    WHERE brand IS NOT NULL
    GROUP BY brand
)
SELECT row_number() OVER (ORDER BY total_units_sold DESC, brand) AS brand_rank, *
FROM brands
QUALIFY brand_rank <= 10
