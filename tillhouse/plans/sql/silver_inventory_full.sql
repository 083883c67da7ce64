WITH loaded_inventory AS (SELECT *, 0 AS batch FROM bronze_inventory)
FROM ${cleaned_inventory}
