SELECT transaction_date, sum(total_revenue) AS total_revenue, sum(total_units_sold)::BIGINT AS total_units_sold
FROM ${gold_daily_sales_summary}
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
