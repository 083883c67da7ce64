SELECT
    _loaded_at,
    count(*) AS delivered_rows,
    count(DISTINCT _source_file) AS files,
    min(inventory_date) AS earliest_date,
    max(inventory_date) AS latest_date
FROM bronze_inventory
WHERE _loaded_at >= TIMESTAMP '2026-02-01'
GROUP BY _loaded_at
