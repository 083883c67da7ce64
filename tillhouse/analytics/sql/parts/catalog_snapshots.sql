-- One row per SKU and snapshot, with the snapshot's place among all snapshots.
WITH dated AS (
    SELECT *, try_cast(regexp_extract(_source_file, '^\d{4}-\d\d-\d\d') AS DATE) AS snapshot_date FROM bronze_product
), kept AS (
    SELECT DISTINCT ON (sku_id, snapshot_date) *
    FROM dated
    WHERE sku_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY _loaded_at DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS place FROM kept
