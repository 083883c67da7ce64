WITH transactions AS ${silver_transactions_full},
inventory AS ${silver_inventory_full},
earlier AS (
    WITH loaded_product AS (FROM bronze_product WHERE _loaded_at < TIMESTAMP '2026-01-01'),
    loaded_store AS (FROM bronze_store WHERE _loaded_at < TIMESTAMP '2026-01-01')
    FROM ${all_mart_rows}
), later AS (
    WITH loaded_product AS (FROM bronze_product QUALIFY rank() OVER (ORDER BY _loaded_at DESC, _source_file DESC) = 1),
    loaded_store AS (FROM bronze_store QUALIFY rank() OVER (ORDER BY _loaded_at DESC, _source_file DESC) = 1)
    FROM ${all_mart_rows}
), described AS (
    SELECT * EXCLUDE (total_revenue, side), sum(side) AS balance
    FROM (SELECT *, -1 AS side FROM earlier UNION ALL SELECT *, 1 FROM later)
    GROUP BY ALL
)
FROM later
SEMI JOIN (SELECT DISTINCT mart, business_date FROM described WHERE balance <> 0) AS affected
    ON affected.mart = later.mart AND affected.business_date IS NOT DISTINCT FROM later.business_date
