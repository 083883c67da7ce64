WITH days AS ${store_trading_days},
calendar AS (
    SELECT
        store_code,
        unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM days
    GROUP BY store_code
)
SELECT
    store_code,
    sales_date,
    round(sum(if(transaction_date = sales_date, days.revenue, 0)), 2) AS revenue,
    round(sum(if(transaction_date > sales_date - 7, days.revenue, 0)), 2) AS revenue_7d,
    round(sum(if(transaction_date > sales_date - 28, days.revenue, 0)), 2) AS revenue_28d,
    round(sum(if(transaction_date >= date_trunc('month', sales_date), days.revenue, 0)), 2) AS revenue_mtd
FROM calendar JOIN days USING (store_code)
WHERE transaction_date <= sales_date
GROUP BY store_code, sales_date
