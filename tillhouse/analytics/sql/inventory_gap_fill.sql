WITH stock AS ${stock_rows},
calendar AS (
    SELECT
        channel_id, sku_id, store_id,
        unnest(generate_series(min(inventory_date), max(inventory_date), INTERVAL 1 DAY))::DATE AS inventory_date
    FROM stock
    GROUP BY channel_id, sku_id, store_id
)
SELECT calendar.*, stock.inventory_date AS carried_from, onhand_qty
FROM calendar ASOF JOIN stock USING (channel_id, sku_id, store_id, inventory_date)
WHERE stock.inventory_date < calendar.inventory_date
