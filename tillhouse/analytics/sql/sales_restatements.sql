WITH reported AS (
    WITH loaded_transactions AS (
        SELECT *, 0 AS batch FROM bronze_transactions WHERE _loaded_at < TIMESTAMP '2026-02-27'
    )
    SELECT
        transaction_date, lpad(store_id_origin, 3, '0') AS store_code,
        quantity_sold AS units, total_extended_line_amount AS revenue
    FROM ${cleaned_transactions}
    WHERE transaction_id IS NOT NULL AND units >= 0 AND revenue >= 0
), sides AS (
    SELECT *, true AS is_old FROM reported
    UNION ALL SELECT transaction_date, store_code, units, revenue, false FROM ${sale_lines}
)
SELECT
    transaction_date,
    store_code,
    sum(if(is_old, units, 0))::BIGINT AS units_before,
    sum(if(is_old, 0, units))::BIGINT AS units_after,
    round(sum(if(is_old, revenue, 0)), 2) AS revenue_before,
    round(sum(if(is_old, 0, revenue)), 2) AS revenue_after
FROM sides
WHERE transaction_date <= (SELECT max(transaction_date) FROM reported)
GROUP BY transaction_date, store_code
HAVING units_before <> units_after OR revenue_before <> revenue_after
