WITH planned AS (SELECT unnest([1, 2, 3, 4, 5]) AS run, TIMESTAMP '2026-03-01 07:00:00' AS eve),
timed AS (SELECT run, eve + to_days(run) AS run_at FROM planned),
sizes AS (
    (WITH runs AS (FROM timed WHERE run <= 1) FROM ${bronze_sizes})
    UNION ALL (WITH runs AS (FROM timed WHERE run <= 2) FROM ${bronze_sizes})
    UNION ALL (WITH runs AS (FROM timed WHERE run <= 3) FROM ${bronze_sizes})
    UNION ALL (WITH runs AS (FROM timed WHERE run <= 4) FROM ${bronze_sizes})
    UNION ALL (WITH runs AS (FROM timed WHERE run <= 5) FROM ${bronze_sizes})
)
SELECT
    (SELECT coalesce(max(run_id), 0) FROM run_log) + row_number() OVER (ORDER BY run_timestamp) AS run_id,
    run_timestamp,
    'PRIMARY' AS run_type,
    'SUCCESS' AS status,
    COLUMNS('_rows'),
    NULL::VARCHAR AS error_message
FROM sizes
