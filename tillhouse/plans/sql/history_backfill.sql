WITH delivered AS (SELECT *, 0 AS run_at FROM ${positional_records} WHERE readable AND layout = 'history'),
loaded_transactions AS (SELECT *, 0 AS batch FROM ${typed_transactions}),
loaded_inventory AS (SELECT *, 0 AS batch FROM ${typed_inventory}),
loaded_product AS ${typed_product},
loaded_store AS ${typed_store}
FROM ${layer_volumes}
