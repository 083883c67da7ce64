WITH loaded_product AS (FROM bronze_product),
loaded_store AS (FROM bronze_store),
earlier AS (
    WITH loaded_transactions AS (SELECT *, 0 AS batch FROM bronze_transactions),
    loaded_inventory AS (SELECT *, 0 AS batch FROM bronze_inventory)
    FROM ${dated_units}
), later AS (
    WITH loaded_transactions AS (SELECT *, 0 AS batch FROM bronze_transactions WHERE _source_file NOT LIKE '2026-01-14/%'),
    loaded_inventory AS (SELECT *, 0 AS batch FROM bronze_inventory WHERE _source_file NOT LIKE '2026-01-14/%')
    FROM ${dated_units}
)
SELECT
    layer,
    table_name,
    business_date,
    count(*) FILTER (NOT mended) AS rows_before,
    count(*) FILTER (mended) AS rows_after,
    coalesce(sum(units) FILTER (NOT mended), 0)::BIGINT AS units_before,
    coalesce(sum(units) FILTER (mended), 0)::BIGINT AS units_after
FROM (SELECT *, false AS mended FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY ALL
