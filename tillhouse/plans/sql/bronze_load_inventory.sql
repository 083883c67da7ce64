WITH runs (run_at) AS (VALUES (TIMESTAMP '2026-03-02 07:00:00'), (TIMESTAMP '2026-03-06 07:00:00')),
delivered AS ${daily_deliveries}
FROM ${typed_inventory}
