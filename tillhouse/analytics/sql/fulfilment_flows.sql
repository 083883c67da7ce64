WITH lines AS ${sale_lines},
origins AS (SELECT store_code, sum(units) AS all_units FROM lines GROUP BY store_code)
SELECT
    store_code AS origin_code,
    fulfilling_code,
    order_fulfillment_method,
    count(DISTINCT transaction_id) AS receipts,
    sum(lines.units)::BIGINT AS units,
    sum(revenue) AS revenue,
    100 * sum(lines.units) / nullif(any_value(all_units), 0) AS origin_units_pct
FROM lines JOIN origins USING (store_code)
WHERE store_code <> fulfilling_code
GROUP BY store_code, fulfilling_code, order_fulfillment_method
