WITH entries AS (
    SELECT
        *,
        format(
            'Run type: {} | Status: {} | Error: {} | Time: {}',
            run_type,
            status,
            coalesce(error_message, 'No new files found in GCS'),
            strftime(run_timestamp, '%Y-%m-%d %H:%M:%S.%g')
        ) AS entry
    FROM ${runs_on_calendar}
)
SELECT
    run_date AS alert_date,
    count(run_id) AS runs,
    coalesce(string_agg(entry, chr(10) ORDER BY run_timestamp, run_id), '') AS summary
FROM entries
GROUP BY run_date
HAVING count(*) FILTER (status = 'SUCCESS') = 0
