SELECT DISTINCT transaction_id, style_id
FROM ${sale_lines} JOIN ${silver_product_full} USING (sku_id)
WHERE style_id IS NOT NULL
