WITH faults AS (
    SELECT
        _source_file,
        transaction_id IS NULL AS no_id,
        sku_id IS NULL AS no_sku,
        store_id_origin IS NULL AS no_store,
        coalesce(quantity_sold < 0, true) AS bad_quantity,
        coalesce(total_extended_line_amount < 0, true) AS bad_amount
    FROM bronze_transactions
)
SELECT
    _source_file,
    count(*) AS row_count,
    count(*) FILTER (no_id) AS null_id_rows,
    count(*) FILTER (no_sku) AS null_sku_rows,
    count(*) FILTER (no_store) AS null_store_rows,
    count(*) FILTER (bad_quantity) AS bad_quantity_rows,
    count(*) FILTER (bad_amount) AS bad_amount_rows,
    count(*) FILTER (no_id OR no_sku OR no_store OR bad_quantity OR bad_amount) AS failing_rows,
    failing_rows * 10 > row_count AS needs_review
FROM faults
GROUP BY _source_file
