WITH snapshots AS ${catalog_snapshots},
calendar AS (SELECT DISTINCT place, snapshot_date FROM snapshots),
compared AS (
    SELECT sku_id, place, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS content FROM snapshots
), pairs AS (
    SELECT sku_id, place, earlier.content[:34] AS old_values, later.content[:34] AS new_values
    FROM (SELECT * REPLACE (place + 1 AS place) FROM compared) AS earlier
    FULL JOIN compared AS later USING (sku_id, place)
)
SELECT
    snapshot_date,
    sku_id,
    CASE WHEN old_values IS NULL THEN 'ADDED' WHEN new_values IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
    CASE WHEN change_type = 'CHANGED' THEN
        array_to_string([names[n] FOR n IN range(1, 35) IF old_values[n] IS DISTINCT FROM new_values[n]], ',')
    END AS changed_columns
FROM pairs JOIN calendar USING (place) JOIN ${declared_columns} ON dataset = 'Product'
WHERE place > 1 AND old_values IS DISTINCT FROM new_values
