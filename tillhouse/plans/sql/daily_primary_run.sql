WITH runs (run_at) AS (VALUES (TIMESTAMP '2026-03-02 07:00:00')),
delivered AS ${daily_deliveries},
loaded_transactions AS ${grown_transactions},
loaded_inventory AS ${grown_inventory},
loaded_product AS ${swapped_product},
loaded_store AS ${swapped_store}
FROM ${layer_volumes}
