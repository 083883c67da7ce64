WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-03-02 07:00', TIMESTAMP '2026-03-06 07:00', INTERVAL 1 DAY)) AS run_at
), delivered AS ${daily_deliveries},
loaded (table_name, file_path, run_at) AS (
    SELECT 'transactions', _source_file, _loaded_at FROM ${grown_transactions}
    UNION ALL SELECT 'inventory', _source_file, _loaded_at FROM ${grown_inventory}
), files AS (
    SELECT lower(label) AS table_name, file_path, arrived_at
    FROM landing_files, (VALUES ('Transactions'), ('Inventory')) AS facts (label)
    WHERE regexp_full_match(file_path, '20[0-9][0-9]-.*/' || label || '/' || label || '_.*\.csv')
), taken AS (
    SELECT
        table_name, file_path, arrived_at,
        coalesce(min(run_at), (SELECT min(runs.run_at) FROM runs WHERE runs.run_at >= arrived_at)) AS loaded_at,
        count(run_at) AS row_count
    FROM files LEFT JOIN loaded USING (table_name, file_path)
    GROUP BY table_name, file_path, arrived_at
)
SELECT
    *,
    date_diff('second', date_trunc('second', arrived_at), date_trunc('second', loaded_at)) / 60 AS wait_minutes,
    wait_minutes <= 30 AS within_goal,
    CASE WHEN row_count > 0 THEN 'LOADED' WHEN loaded_at IS NULL THEN 'WAITING' ELSE 'NO ROWS' END AS status
FROM taken
