WITH days AS (SELECT DATE '2026-03-02' + unnest([0, 1, 2, 3, 4]) AS file_date),
due AS (SELECT file_date, unnest(['Transactions', 'Inventory', 'Product', 'Store']) AS dataset FROM days),
expected AS (
    SELECT *, format('{0}/{1}/{1}_{2}.csv', file_date, dataset, strftime(file_date, '%Y%m%d')) AS expected_path FROM due
)
SELECT
    expected.*,
    arrived_at,
    (arrived_at + INTERVAL 330 MINUTE)::DATE AS arrival_date,
    CASE
        WHEN arrived_at IS NULL THEN 'MISSING'
        WHEN arrived_at + INTERVAL 330 MINUTE <= file_date + TIME '12:30:00' THEN 'PRIMARY'
        WHEN arrived_at + INTERVAL 330 MINUTE <= file_date + TIME '16:00:00' THEN 'FALLBACK'
        ELSE 'LATE'
    END AS delivery,
    (
        SELECT count(*) FROM ${split_lines} WHERE file_path = expected_path AND NOT is_header AND line_text <> ''
    ) AS data_lines
FROM expected LEFT JOIN landing_files ON file_path = expected_path
