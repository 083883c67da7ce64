-- Expects delivered(dataset, f, file_path, run_at).
SELECT
    f[1] AS division_code, f[2] AS division_desc, f[3] AS department_code, f[4] AS department_desc,
    f[5] AS class_code, f[6] AS class_desc, f[7] AS subclass_code, f[8] AS subclass_desc, f[9] AS vendor_id,
    f[10] AS vendor_name, f[11] AS style_id, f[12] AS style_desc, f[13] AS color_id, f[14] AS color_desc,
    f[15] AS color_family_desc, f[16] AS size, f[17] AS sku_id, f[18] AS product_status,
    try_cast(f[19] AS DOUBLE) AS unit_retail_price, try_cast(f[20] AS DOUBLE) AS unit_launch_price,
    try_cast(f[21] AS DOUBLE) AS current_msrp, try_cast(f[22] AS DOUBLE) AS unit_cost,
    try_cast(f[23] AS DATE) AS launch_date, f[24] AS season_code, f[25] AS season_code_desc,
    f[26] AS fashion_grade, f[27] AS ean, f[28] AS carryover, f[29] AS collection, f[30] AS price_status,
    try_cast(f[31] AS DATE) AS exit_date, f[32] AS brand, f[33] AS material, f[34] AS product_life_cycle,
    f[35] AS created_timestamp, f[36] AS updated_timestamp, file_path AS _source_file, run_at AS _loaded_at
FROM delivered
WHERE dataset = 'Product'
