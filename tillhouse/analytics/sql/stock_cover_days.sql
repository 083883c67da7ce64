WITH latest AS (FROM ${stock_rows} QUALIFY inventory_date = max(inventory_date) OVER ())
SELECT
    channel_id, sku_id, store_id, inventory_date, onhand_qty,
    sum(if(inventory_date - transaction_date BETWEEN 0 AND 27, units, 0))::BIGINT AS units_28d,
    28 * greatest(onhand_qty, 0) / nullif(units_28d, 0) AS cover_days
FROM latest LEFT JOIN ${sale_lines} USING (channel_id, sku_id, fulfilling_code)
GROUP BY channel_id, sku_id, store_id, inventory_date, onhand_qty
