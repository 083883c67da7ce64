-- The run log by date, with an otherwise null row for each day without a run.
WITH days AS (
    SELECT unnest(generate_series(min(run_timestamp)::DATE, max(run_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS run_date
    FROM run_log
)
FROM days LEFT JOIN run_log ON run_timestamp::DATE = run_date
