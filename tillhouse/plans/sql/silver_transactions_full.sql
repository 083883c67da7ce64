WITH loaded_transactions AS (SELECT *, 0 AS batch FROM bronze_transactions)
FROM ${cleaned_transactions}
