-- Expects loaded_product.
WITH kept AS (
    SELECT DISTINCT ON (sku_id) * FROM loaded_product
    ORDER BY _loaded_at DESC, _source_file DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    *,
    if(sku_id IS NOT NULL, 'PASS', 'FAIL') AS dq_sku_id,
    if(product_status IS NOT NULL, 'PASS', 'FAIL') AS dq_product_status,
    if(unit_retail_price >= 0, 'PASS', 'FAIL') AS dq_price
FROM ${with_real_timestamps}
