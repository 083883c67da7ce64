WITH loaded_inventory AS (SELECT *, _loaded_at AS batch FROM bronze_inventory)
FROM ${cleaned_inventory}
