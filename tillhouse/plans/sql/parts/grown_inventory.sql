-- Expects delivered. Bronze with the new rows; each run is a batch, and all that was there before is one.
SELECT *, NULL::TIMESTAMP AS batch FROM bronze_inventory
UNION ALL
SELECT *, _loaded_at FROM ${typed_inventory}
