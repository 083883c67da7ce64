-- Every listed file with the layout, dataset and date that its path implies.
WITH named AS (
    SELECT
        *,
        try_cast(regexp_extract(file_path, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS first_date,
        [
            name FOR name IN ['Transactions', 'Inventory', 'Product', 'Store']
            IF regexp_full_match(file_path, '.*historic_data/[0-9]{4}-[0-9]{2}-[0-9]{2}/' || name || '_[0-9]+\.csv')
        ][1] AS history,
        [
            name FOR name IN ['Transactions', 'Inventory']
            IF regexp_full_match(file_path, '20[0-9][0-9]-.*/' || name || '/' || name || '_.*\.csv')
        ][1] AS fact
    FROM landing_files
), placed AS (
    SELECT
        *,
        [
            name FOR name IN ['Product', 'Store']
            IF file_path = first_date || '/' || name || '/' || name || '_' || strftime(first_date, '%Y%m%d') || '.csv'
        ][1] AS dimension
    FROM named
)
SELECT
    file_path,
    arrived_at,
    coalesce(history, fact, dimension) AS dataset,
    CASE WHEN history IS NOT NULL THEN 'history' WHEN dataset IS NOT NULL THEN 'daily' ELSE 'ignored' END AS layout,
    CASE WHEN dataset IS NOT NULL THEN first_date END AS file_date
FROM placed
