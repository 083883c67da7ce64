SELECT
    task_name, task_state, scheduled_time, completed_time,
    date_diff('second', date_trunc('second', scheduled_time), date_trunc('second', completed_time)) AS duration_sec,
    error_message
FROM task_runs
WHERE task_name = 'TASK_SILVER_INVENTORY'
    AND scheduled_time >= (SELECT max(scheduled_time) - INTERVAL 4 HOUR FROM task_runs)
