SELECT store_code, transaction_date, sum(revenue) AS revenue
FROM ${sale_lines}
WHERE store_code IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY store_code, transaction_date
