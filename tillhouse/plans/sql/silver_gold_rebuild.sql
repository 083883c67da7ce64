WITH loaded_transactions AS (SELECT *, 0 AS batch FROM bronze_transactions),
loaded_inventory AS (SELECT *, 0 AS batch FROM bronze_inventory),
loaded_product AS (FROM bronze_product),
loaded_store AS (FROM bronze_store)
FROM ${layer_volumes}
