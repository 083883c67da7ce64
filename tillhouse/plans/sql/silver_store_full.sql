WITH loaded_store AS (FROM bronze_store)
FROM ${cleaned_store}
