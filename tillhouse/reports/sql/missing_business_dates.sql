WITH present AS (SELECT DISTINCT table_name, business_date FROM ${silver_fact_rows})
SELECT table_name, unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS missing_date
FROM present
GROUP BY table_name
EXCEPT FROM present
