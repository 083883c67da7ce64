SELECT
    transaction_type,
    count(*) AS line_count,
    sum(total_extended_line_amount) AS total_amount,
    min(total_extended_line_amount) AS lowest_amount,
    count(*) FILTER (quantity_sold > 0) AS positive_quantity_lines
FROM ${silver_transactions_full}
WHERE total_extended_line_amount < 0
GROUP BY transaction_type
