-- Expects loaded_store.
WITH kept AS (
    SELECT DISTINCT ON (store_id) * FROM loaded_store
    ORDER BY _loaded_at DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    *,
    if(store_id IS NOT NULL, 'PASS', 'FAIL') AS dq_store_id,
    if(store_name IS NOT NULL, 'PASS', 'FAIL') AS dq_store_name,
    if(store_status IS NOT NULL, 'PASS', 'FAIL') AS dq_store_status,
    if(store_open_date IS NOT NULL, 'PASS', 'FAIL') AS dq_open_date
FROM ${with_real_timestamps}
