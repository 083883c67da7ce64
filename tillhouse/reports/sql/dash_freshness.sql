SELECT
    run_timestamp::DATE AS last_load_date,
    run_type,
    status,
    (SELECT max(run_timestamp) FROM run_log WHERE status = 'SUCCESS') AS last_success_at
FROM run_log
ORDER BY run_timestamp DESC, run_id DESC
LIMIT 1
