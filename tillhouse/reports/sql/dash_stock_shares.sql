WITH mart AS ${gold_inventory_health},
counts (scope, stock_rows, out_of_stock_rows, low_stock_rows) AS (
    SELECT 'all', count(*), count(*) FILTER (onhand_qty = 0), count(*) FILTER (onhand_qty < 5 AND onhand_qty <> 0)
    FROM mart
    UNION ALL
    SELECT 'latest', count(*), count(*) FILTER (onhand_qty = 0), count(*) FILTER (onhand_qty < 5 AND onhand_qty <> 0)
    FROM mart
    WHERE inventory_date = (SELECT max(inventory_date) FROM mart)
)
SELECT
    *,
    100 * out_of_stock_rows / nullif(stock_rows, 0) AS out_of_stock_pct,
    100 * low_stock_rows / nullif(stock_rows, 0) AS low_stock_pct
FROM counts
