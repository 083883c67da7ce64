-- Expects delivered. The delivered snapshot, or the old table if there is none.
WITH snapshot AS ${typed_product}
FROM snapshot UNION ALL FROM bronze_product WHERE NOT EXISTS (FROM snapshot)
