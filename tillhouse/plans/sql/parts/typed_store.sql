-- Expects delivered(dataset, f, file_path, run_at).
SELECT
    f[1] AS channel_desc, f[2] AS channel_id, try_cast(f[3] AS BIGINT) AS store_id, f[4] AS store_name,
    f[5] AS store_status, try_cast(f[6] AS DATE) AS store_open_date, try_cast(f[7] AS DATE) AS store_close_date,
    f[8] AS store_type, try_cast(f[9] AS DOUBLE) AS longitude, try_cast(f[10] AS DOUBLE) AS latitude,
    f[11] AS country, f[12] AS district, f[13] AS region, f[14] AS city, f[15] AS state, f[16] AS zipcode,
    f[17] AS location_type, f[18] AS climate, try_cast(f[19] AS BIGINT) AS total_store_area,
    try_cast(f[20] AS BIGINT) AS store_selling_area, try_cast(f[21] AS BIGINT) AS traffic, f[22] AS like_store_id,
    f[23] AS store_tier_grade, try_cast(f[24] AS DATE) AS comp_date, f[25] AS comp_status, f[26] AS perimeter,
    f[27] AS created_timestamp, f[28] AS updated_timestamp, file_path AS _source_file, run_at AS _loaded_at
FROM delivered
WHERE dataset = 'Store'
