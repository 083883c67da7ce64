WITH timed AS (
    SELECT *, date_diff('second', date_trunc('second', scheduled_time), date_trunc('second', completed_time)) AS seconds
    FROM task_runs
)
SELECT
    task_name,
    last(task_state ORDER BY scheduled_time, task_state) AS last_state,
    max(scheduled_time) AS last_scheduled_time,
    count(*) AS runs,
    count(*) FILTER (task_state = 'FAILED') AS failed_runs,
    count(*) FILTER (task_state = 'SKIPPED') AS skipped_runs,
    avg(seconds) FILTER (task_state = 'SUCCEEDED') AS mean_duration_sec,
    max(seconds) FILTER (task_state = 'SUCCEEDED') AS longest_duration_sec
FROM timed
GROUP BY task_name
