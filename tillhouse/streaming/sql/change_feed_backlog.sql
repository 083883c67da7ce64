WITH loaded_transactions AS (SELECT *, 0 AS batch FROM bronze_transactions WHERE _loaded_at < TIMESTAMP '2026-02-27'),
loaded_inventory AS (SELECT *, 0 AS batch FROM bronze_inventory WHERE _loaded_at < TIMESTAMP '2026-02-27'),
target (fact, business_date) AS (
    SELECT 'transactions', transaction_date FROM ${cleaned_transactions}
    UNION ALL SELECT 'inventory', inventory_date FROM ${cleaned_inventory}
), pending AS (
    SELECT
        table_name,
        count(_loaded_at) > 0 AS has_data,
        count(_loaded_at) AS pending_rows,
        count(DISTINCT _loaded_at) AS pending_loads,
        min(business_date) AS earliest_date
    FROM (VALUES ('transactions'), ('inventory')) AS facts (table_name)
    LEFT JOIN (FROM ${bronze_fact_rows} WHERE _loaded_at >= TIMESTAMP '2026-02-27') USING (table_name)
    GROUP BY table_name
)
SELECT
    *,
    (SELECT count(*) FROM target WHERE fact = table_name) AS target_rows,
    (SELECT count(*) FROM target WHERE fact = table_name AND business_date >= earliest_date) AS target_rows_in_range
FROM pending
