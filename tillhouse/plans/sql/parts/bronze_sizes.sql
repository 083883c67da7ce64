-- Expects runs(run_at). The rows of each Bronze table after those runs.
WITH delivered AS ${daily_deliveries}
SELECT
    (SELECT max(run_at) FROM runs) AS run_timestamp,
    (SELECT count(*) FROM ${grown_transactions}) AS transactions_rows,
    (SELECT count(*) FROM ${grown_inventory}) AS inventory_rows,
    (SELECT count(*) FROM ${swapped_product}) AS product_rows,
    (SELECT count(*) FROM ${swapped_store}) AS store_rows
