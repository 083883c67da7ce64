WITH dated AS (
    SELECT
        *,
        lpad(store_id::VARCHAR, 3, '0') AS code,
        try_cast(regexp_extract(_source_file, '^\d{4}-\d\d-\d\d') AS DATE) AS snapshot_date
    FROM bronze_store
), tiers AS (
    SELECT DISTINCT ON (code, snapshot_date) code, snapshot_date, store_tier_grade
    FROM dated
    ORDER BY _loaded_at DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    date_trunc('month', transaction_date)::DATE AS sales_month,
    store_tier_grade,
    count(*) AS line_count,
    sum(units)::BIGINT AS units,
    sum(revenue) AS revenue
FROM ${sale_lines} AS lines ASOF LEFT JOIN tiers ON store_code = code AND transaction_date >= snapshot_date
WHERE transaction_date IS NOT NULL
GROUP BY sales_month, store_tier_grade
