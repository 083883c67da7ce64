WITH loaded_inventory AS (SELECT *, _loaded_at >= TIMESTAMP '2026-02-27' AS batch FROM bronze_inventory)
FROM ${cleaned_inventory}
