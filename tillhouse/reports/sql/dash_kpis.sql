SELECT
    sum(mart.total_revenue) AS total_revenue,
    sum(mart.gross_profit) AS gross_profit,
    100 * sum(mart.gross_profit) / nullif(sum(mart.total_revenue), 0) AS margin_pct,
    sum(mart.total_units_sold)::BIGINT AS total_units_sold,
    (SELECT count(store_id) FROM ${silver_store_full} WHERE store_status = 'Aperto') AS operating_stores
FROM ${gold_daily_sales_summary} AS mart
