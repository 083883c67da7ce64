WITH counted AS (
    SELECT 'transactions' AS table_name, _source_file AS file, count(*) AS row_count, count(COLUMNS('^[a-z].*'))
    FROM bronze_transactions GROUP BY _source_file
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, _source_file AS file, count(*) AS row_count, count(COLUMNS('^[a-z].*'))
    FROM bronze_inventory GROUP BY _source_file
    UNION ALL BY NAME
    SELECT 'product' AS table_name, _source_file AS file, count(*) AS row_count, count(COLUMNS('^[a-z].*'))
    FROM bronze_product GROUP BY _source_file
    UNION ALL BY NAME
    SELECT 'store' AS table_name, _source_file AS file, count(*) AS row_count, count(COLUMNS('^[a-z].*'))
    FROM bronze_store GROUP BY _source_file
), cells AS (
    SELECT *, row_count - filled AS null_rows
    FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, file, row_count)) INTO NAME column_name VALUE filled)
), compared AS (
    SELECT
        table_name, own.file AS _source_file, own.row_count, column_name, own.null_rows,
        100 * own.null_rows / own.row_count AS null_pct,
        100 * sum(other.null_rows) / sum(other.row_count) AS usual_null_pct
    FROM cells own JOIN cells other USING (table_name, column_name)
    WHERE own.file <> other.file
    GROUP BY ALL
)
FROM compared WHERE null_rows >= 10 AND round(null_pct - usual_null_pct, 6) > 20
