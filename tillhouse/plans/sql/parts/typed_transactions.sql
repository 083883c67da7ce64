-- Expects delivered(dataset, f, file_path, run_at).
SELECT
    f[1] AS channel_id, f[2] AS channel_desc, f[3] AS transaction_id, try_cast(f[4] AS DATE) AS transaction_date,
    f[5] AS transaction_type, try_cast(f[6] AS BIGINT) AS line_id, f[7] AS sku_id, f[8] AS store_id_origin,
    f[9] AS store_id_fullfilled, f[10] AS order_fulfillment_method, try_cast(f[11] AS BIGINT) AS quantity_sold,
    try_cast(f[12] AS DOUBLE) AS current_msrp, try_cast(f[13] AS DOUBLE) AS unit_retail_price,
    try_cast(f[14] AS DOUBLE) AS discount_amount, try_cast(f[15] AS DOUBLE) AS unit_net_selling_price,
    try_cast(f[16] AS DOUBLE) AS total_extended_line_amount, try_cast(f[17] AS DOUBLE) AS unit_cost,
    try_cast(f[18] AS DOUBLE) AS total_cost, f[19] AS price_status, f[20] AS clearance_indicator,
    try_cast(f[21] AS DATE) AS launch_date, try_cast(f[22] AS DOUBLE) AS launch_price,
    f[23] AS created_timestamp, f[24] AS updated_timestamp, file_path AS _source_file, run_at AS _loaded_at
FROM delivered
WHERE dataset = 'Transactions'
