SELECT
    run_date,
    count(run_id) AS runs,
    count(*) FILTER (run_type = 'PRIMARY' AND status = 'SUCCESS') = 0 AS fallback_due,
    count(*) FILTER (run_type = 'FALLBACK' AND status = 'SUCCESS') > 0 AS rebuild_due,
    count(*) FILTER (status = 'SUCCESS') = 0 AS alert_due
FROM ${runs_on_calendar}
GROUP BY run_date
