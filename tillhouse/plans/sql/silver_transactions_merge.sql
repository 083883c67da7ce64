WITH loaded_transactions AS (SELECT *, _loaded_at >= TIMESTAMP '2026-02-27' AS batch FROM bronze_transactions)
FROM ${cleaned_transactions}
