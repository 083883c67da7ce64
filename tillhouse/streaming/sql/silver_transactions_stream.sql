WITH loaded_transactions AS (SELECT *, _loaded_at AS batch FROM bronze_transactions)
FROM ${cleaned_transactions}
