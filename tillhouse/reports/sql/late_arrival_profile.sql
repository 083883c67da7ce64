SELECT
    table_name,
    (_loaded_at + INTERVAL 330 MINUTE)::DATE - business_date AS delay_days,
    count(*) AS row_count,
    100 * sum(count(*)) OVER (PARTITION BY table_name ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY table_name) AS cumulative_pct
FROM ${bronze_fact_rows}
WHERE business_date IS NOT NULL
GROUP BY table_name, delay_days
