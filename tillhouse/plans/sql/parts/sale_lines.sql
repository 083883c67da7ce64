-- The current transaction lines that count as sales.
SELECT
    *,
    quantity_sold AS units,
    total_extended_line_amount AS revenue,
    lpad(store_id_origin, 3, '0') AS store_code,
    lpad(store_id_fullfilled, 3, '0') AS fulfilling_code
FROM ${silver_transactions_full}
WHERE transaction_id IS NOT NULL AND units >= 0 AND revenue >= 0
