-- Expects delivered. The delivered snapshot, or the old table if there is none.
WITH snapshot AS ${typed_store}
FROM snapshot UNION ALL FROM bronze_store WHERE NOT EXISTS (FROM snapshot)
