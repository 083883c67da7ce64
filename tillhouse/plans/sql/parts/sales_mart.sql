-- Expects the Silver tables as transactions and store.
WITH lines AS (
    SELECT *, quantity_sold AS units, total_extended_line_amount AS revenue, lpad(store_id_origin, 3, '0') AS code
    FROM transactions
    WHERE transaction_id IS NOT NULL AND units >= 0 AND revenue >= 0
), places AS (
    SELECT lpad(store_id::VARCHAR, 3, '0') AS code, store_name, city, region, country, store_type FROM store
)
SELECT
    transaction_date,
    store_id_origin AS store_id,
    places.* EXCLUDE (code),
    count(DISTINCT transaction_id) AS total_transactions,
    sum(units)::BIGINT AS total_units_sold,
    sum(revenue) AS total_revenue,
    sum(lines.total_cost) AS total_cost,
    sum(revenue) - sum(lines.total_cost) AS gross_profit,
    sum(discount_amount) AS total_discount,
    avg(unit_net_selling_price) AS avg_selling_price
FROM lines LEFT JOIN places USING (code)
GROUP BY ALL
