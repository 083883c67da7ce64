FROM ${gold_inventory_health} AS mart
SEMI JOIN bronze_inventory AS batch
    ON batch._loaded_at >= TIMESTAMP '2026-02-27' AND batch.inventory_date IS NOT DISTINCT FROM mart.inventory_date
