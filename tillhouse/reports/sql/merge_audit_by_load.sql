WITH fates AS (
    SELECT
        *,
        CASE
            WHEN list_count(key_parts) < len(key_parts) THEN 'null'
            WHEN _loaded_at > min(_loaded_at) OVER (PARTITION BY table_name, key_parts) THEN 'updated'
            ELSE 'inserted'
        END AS fate
    FROM ${bronze_fact_rows}
)
SELECT
    table_name,
    _loaded_at,
    count(*) AS bronze_rows,
    count(DISTINCT key_parts) FILTER (fate = 'inserted') AS inserted_keys,
    count(DISTINCT key_parts) FILTER (fate = 'updated') AS updated_keys,
    count(DISTINCT key_parts) FILTER (fate = 'null') AS null_keys,
    min(business_date) AS earliest_date,
    max(business_date) AS latest_date
FROM fates
GROUP BY table_name, _loaded_at
