WITH snapshots AS ${catalog_snapshots},
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY sku_id, unit_retail_price, product_status ORDER BY place) AS run
    FROM snapshots
), spans AS (
    SELECT sku_id, unit_retail_price, product_status, min(snapshot_date) AS valid_from, max(place) + 1 AS place
    FROM runs
    GROUP BY sku_id, unit_retail_price, product_status, run
)
SELECT sku_id, valid_from, snapshot_date AS valid_to, unit_retail_price, product_status, valid_to IS NULL AS is_current
FROM spans LEFT JOIN (SELECT DISTINCT place, snapshot_date FROM snapshots) USING (place)
