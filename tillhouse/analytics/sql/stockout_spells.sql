WITH stock AS ${stock_rows},
empty_days AS (
    SELECT
        *,
        inventory_date - row_number() OVER (PARTITION BY channel_id, sku_id, store_id ORDER BY inventory_date)::INTEGER
            AS spell
    FROM stock
    WHERE onhand_qty = 0
), spells AS (
    SELECT channel_id, sku_id, store_id, min(inventory_date) AS start_date, max(inventory_date) AS end_date
    FROM empty_days
    GROUP BY channel_id, sku_id, store_id, spell
)
SELECT spells.*, end_date - start_date + 1 AS spell_days, coalesce(onhand_qty > 0, false) AS restocked
FROM spells
LEFT JOIN (SELECT *, inventory_date - 1 AS end_date FROM stock) USING (channel_id, sku_id, store_id, end_date)
