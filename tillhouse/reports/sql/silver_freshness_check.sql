WITH dated AS (
    SELECT *, business_date = max(business_date) OVER (PARTITION BY table_name) AS is_latest FROM ${silver_fact_rows}
)
SELECT
    table_name,
    count(_loaded_at) AS total_rows,
    max(business_date) AS latest_date,
    count(*) FILTER (is_latest) AS latest_date_rows,
    (max(_loaded_at) + INTERVAL 330 MINUTE)::DATE AS load_date,
    load_date - latest_date AS lag_days,
    coalesce(lag_days <= 1, false) AS is_fresh
FROM (VALUES ('transactions'), ('inventory')) AS facts (table_name) LEFT JOIN dated USING (table_name)
GROUP BY table_name
