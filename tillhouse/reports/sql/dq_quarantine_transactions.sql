SELECT
    transaction_id, line_id, transaction_date, quantity_sold, total_extended_line_amount, _source_file,
    concat_ws(
        ',',
        if(dq_transaction_id = 'FAIL', 'dq_transaction_id', NULL),
        if(dq_sku_id = 'FAIL', 'dq_sku_id', NULL),
        if(dq_store_id = 'FAIL', 'dq_store_id', NULL),
        if(dq_quantity = 'FAIL', 'dq_quantity', NULL),
        if(dq_amount = 'FAIL', 'dq_amount', NULL)
    ) AS failed_flags,
    dq_transaction_id = 'PASS' AND dq_quantity = 'PASS' AS in_product_mart,
    in_product_mart AND dq_amount = 'PASS' AS in_sales_mart
FROM ${silver_transactions_full}
WHERE failed_flags <> ''
