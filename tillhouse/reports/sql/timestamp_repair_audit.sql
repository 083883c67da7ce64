WITH texts AS (
    SELECT 'transactions' AS table_name, created_timestamp, updated_timestamp FROM bronze_transactions
    UNION ALL SELECT 'product', created_timestamp, updated_timestamp FROM bronze_product
    UNION ALL SELECT 'store', created_timestamp, updated_timestamp FROM bronze_store
), kept AS (
    SELECT *, [created_timestamp IS NULL, updated_timestamp IS NULL] AS were_null FROM texts
), readings AS (
    SELECT
        table_name,
        unnest(['created_timestamp', 'updated_timestamp']) AS column_name,
        unnest(were_null) AS was_null,
        unnest([created_timestamp, updated_timestamp]) AS moment
    FROM ${with_real_timestamps}
), audited AS (
    SELECT table_name, unnest(['created_timestamp', 'updated_timestamp']) AS column_name
    FROM (VALUES ('transactions'), ('product'), ('store')) AS stored (table_name)
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (was_null) AS null_values,
    count(moment) AS readable_values,
    count(*) FILTER (NOT was_null AND moment IS NULL) AS unreadable_values,
    min(moment) AS earliest,
    max(moment) AS latest
FROM audited LEFT JOIN readings USING (table_name, column_name)
GROUP BY table_name, column_name
