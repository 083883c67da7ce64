WITH written AS (
    SELECT store_id_origin, lpad(store_id_origin, 3, '0') AS store_code, count(*) AS line_count
    FROM ${silver_transactions_full}
    GROUP BY store_id_origin
)
SELECT
    written.*,
    count(store_id) AS matching_stores,
    CASE
        WHEN store_id_origin IS NULL THEN 'NULL'
        WHEN length(store_id_origin) > 3 THEN 'TRUNCATED'
        WHEN matching_stores = 0 THEN 'UNKNOWN'
        WHEN matching_stores > 1 THEN 'AMBIGUOUS'
        WHEN length(store_id_origin) < 3 THEN 'PADDED'
        ELSE 'MATCHED'
    END AS finding
FROM written LEFT JOIN ${silver_store_full} ON lpad(store_id::VARCHAR, 3, '0') = store_code
GROUP BY store_id_origin, store_code, line_count
