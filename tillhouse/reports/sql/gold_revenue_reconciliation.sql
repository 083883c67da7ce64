WITH entries (transaction_date, kind, amount) AS (
    SELECT
        transaction_date,
        CASE
            WHEN transaction_id IS NULL OR coalesce(quantity_sold < 0, true) THEN 'line excluded'
            WHEN coalesce(total_extended_line_amount < 0, true) THEN 'line disputed'
            ELSE 'line'
        END,
        total_extended_line_amount
    FROM ${silver_transactions_full}
    UNION ALL SELECT transaction_date, 'sales mart', total_revenue FROM ${gold_daily_sales_summary}
    UNION ALL SELECT transaction_date, 'product mart', total_revenue FROM ${gold_product_sales_performance}
)
SELECT
    transaction_date,
    count(*) FILTER (kind LIKE 'line%') AS silver_lines,
    round(coalesce(sum(amount) FILTER (kind LIKE 'line%'), 0), 2) AS silver_amount,
    round(coalesce(sum(amount) FILTER (kind = 'line excluded'), 0), 2) AS excluded_amount,
    count(*) FILTER (kind = 'line disputed') AS disputed_lines,
    round(coalesce(sum(amount) FILTER (kind = 'line disputed'), 0), 2) AS disputed_amount,
    round(coalesce(sum(amount) FILTER (kind = 'sales mart'), 0), 2) AS sales_mart_revenue,
    round(coalesce(sum(amount) FILTER (kind = 'product mart'), 0), 2) AS product_mart_revenue
FROM entries
GROUP BY transaction_date
