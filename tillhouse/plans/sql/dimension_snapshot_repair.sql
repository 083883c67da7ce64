WITH wanted (file_path) AS (
    VALUES ('2026-03-02/Product/Product_20260302.csv'), ('2026-03-02/Store/Store_20260302.csv')
), repair AS (
    SELECT count(*) = 2 AS happens FROM landing_files SEMI JOIN wanted USING (file_path)
), lines AS (
    FROM ${positional_records} SEMI JOIN wanted USING (file_path) WHERE readable
), earlier (table_name, id) AS (
    SELECT 'product', sku_id FROM bronze_product UNION ALL SELECT 'store', store_id::VARCHAR FROM bronze_store
), later (table_name, id) AS (
    SELECT lower(dataset), if(dataset = 'Product', f[17], try_cast(f[3] AS BIGINT)::VARCHAR)
    FROM lines WHERE (FROM repair)
    UNION ALL FROM earlier WHERE NOT (FROM repair)
), sides AS (
    SELECT *, true AS is_old FROM earlier UNION ALL SELECT *, false FROM later
), ids AS (
    SELECT layer, table_name, id, count_if(is_old) AS old_rows, count_if(NOT is_old) AS new_rows
    FROM (SELECT 'bronze' AS layer, * FROM sides UNION ALL SELECT DISTINCT 'silver', * FROM sides)
    GROUP BY ALL
)
SELECT
    layer,
    table_name,
    coalesce(sum(old_rows), 0)::BIGINT AS rows_before,
    coalesce(sum(new_rows), 0)::BIGINT AS rows_after,
    count(id) FILTER (new_rows = 0) AS keys_dropped,
    count(id) FILTER (old_rows = 0) AS keys_added
FROM (VALUES ('bronze', 'product'), ('bronze', 'store'), ('silver', 'product'), ('silver', 'store'))
    AS stored (layer, table_name)
LEFT JOIN ids USING (layer, table_name)
GROUP BY ALL
