WITH runs (run_at) AS (SELECT TIMESTAMP '2026-03-04 07:00:00' + to_days(unnest([0, 1, 2]))),
delivered AS ${daily_deliveries}
FROM ${swapped_product}
