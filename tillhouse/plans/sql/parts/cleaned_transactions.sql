-- Expects loaded_transactions with a batch column. An incomplete key keeps one row per batch.
WITH kept AS (
    SELECT DISTINCT ON (transaction_id, line_id, if(transaction_id IS NULL OR line_id IS NULL, batch, NULL))
        * EXCLUDE (batch)
    FROM loaded_transactions
    ORDER BY _loaded_at DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    *,
    if(transaction_id IS NOT NULL, 'PASS', 'FAIL') AS dq_transaction_id,
    if(sku_id IS NOT NULL, 'PASS', 'FAIL') AS dq_sku_id,
    if(store_id_origin IS NOT NULL, 'PASS', 'FAIL') AS dq_store_id,
    if(quantity_sold >= 0, 'PASS', 'FAIL') AS dq_quantity,
    if(total_extended_line_amount >= 0, 'PASS', 'FAIL') AS dq_amount
FROM ${with_real_timestamps}
