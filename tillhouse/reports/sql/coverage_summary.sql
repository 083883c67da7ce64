WITH lines AS ${silver_transactions_full}, stores AS ${silver_store_full}
SELECT
    (SELECT min(transaction_date) FROM lines) AS history_start,
    (SELECT max(transaction_date) FROM lines) AS history_end,
    (SELECT count(*) FROM lines) AS transaction_rows,
    (SELECT count(*) FROM ${silver_inventory_full}) AS inventory_rows,
    (SELECT count(sku_id) FROM ${silver_product_full}) AS skus,
    (SELECT count(store_id) FROM stores) AS stores,
    (SELECT count(store_id) FROM stores WHERE store_status = 'Aperto') AS open_stores,
    (SELECT count(store_id) FROM stores WHERE store_status = 'Chiuso') AS closed_stores,
    total_revenue,
    margin_pct
FROM ${dash_kpis}
