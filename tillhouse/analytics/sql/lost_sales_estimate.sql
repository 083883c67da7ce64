WITH openings AS (
    SELECT *, inventory_date + 1 AS transaction_date
    FROM ${stock_rows}
    QUALIFY inventory_date < max(inventory_date) OVER ()
)
SELECT
    channel_id, sku_id, store_id,
    count(DISTINCT inventory_date) FILTER (onhand_qty > 0) AS stocked_days,
    count(DISTINCT inventory_date) FILTER (onhand_qty = 0) AS empty_days,
    coalesce(sum(units) FILTER (onhand_qty > 0), 0)::BIGINT AS stocked_units,
    stocked_units * empty_days / stocked_days AS lost_units
FROM openings LEFT JOIN ${sale_lines} USING (channel_id, sku_id, fulfilling_code, transaction_date)
GROUP BY channel_id, sku_id, store_id
HAVING stocked_days > 0 AND empty_days > 0
