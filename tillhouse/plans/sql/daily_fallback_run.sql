WITH runs (run_at) AS (VALUES (TIMESTAMP '2026-03-03 10:30:00')),
delivered AS ${daily_deliveries},
loaded_transactions AS (SELECT * REPLACE (0 AS batch) FROM ${grown_transactions}),
loaded_inventory AS (SELECT * REPLACE (0 AS batch) FROM ${grown_inventory}),
loaded_product AS ${swapped_product},
loaded_store AS ${swapped_store}
FROM ${layer_volumes}
WHERE NOT EXISTS (
    FROM run_log WHERE run_type = 'PRIMARY' AND status = 'SUCCESS' AND run_timestamp::DATE = DATE '2026-03-03'
)
