WITH loaded_product AS (FROM bronze_product)
FROM ${cleaned_product}
