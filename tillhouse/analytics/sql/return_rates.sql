SELECT
    brand,
    channel_id,
    sum(greatest(quantity_sold, 0))::BIGINT AS units_sold,
    sum(greatest(-quantity_sold, 0))::BIGINT AS units_returned,
    coalesce(-sum(total_extended_line_amount) FILTER (quantity_sold < 0), 0) AS refunded_amount,
    100 * units_returned / nullif(units_sold, 0) AS return_pct
FROM ${silver_transactions_full} LEFT JOIN ${silver_product_full} USING (sku_id)
WHERE transaction_id IS NOT NULL AND quantity_sold <> 0
GROUP BY brand, channel_id
