SELECT
    sku_id,
    count(*) AS line_count,
    sum(quantity_sold)::BIGINT AS units,
    round(sum(total_extended_line_amount), 2) AS amount,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM ${silver_transactions_full} ANTI JOIN bronze_product USING (sku_id)
WHERE sku_id IS NOT NULL
GROUP BY sku_id
