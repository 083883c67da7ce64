WITH stock AS ${stock_rows},
openings AS (
    SELECT channel_id, sku_id, store_id, inventory_date + 1 AS inventory_date, onhand_qty AS opening_qty FROM stock
), sold AS (
    SELECT
        channel_id, sku_id, lpad(store_id_fullfilled, 3, '0') AS fulfilling_code, transaction_date AS inventory_date,
        sum(quantity_sold)::BIGINT AS sold_qty
    FROM ${silver_transactions_full}
    GROUP BY ALL
)
SELECT
    channel_id, sku_id, store_id, inventory_date, opening_qty,
    coalesce(receipts_qty, 0) AS received_qty,
    coalesce(sold_qty, 0) AS net_sold_qty,
    onhand_qty AS closing_qty,
    closing_qty - opening_qty - received_qty + net_sold_qty AS unexplained_qty
FROM stock
JOIN openings USING (channel_id, sku_id, store_id, inventory_date)
LEFT JOIN sold USING (channel_id, sku_id, fulfilling_code, inventory_date)
WHERE unexplained_qty <> 0
