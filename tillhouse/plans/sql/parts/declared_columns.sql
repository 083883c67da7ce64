-- The file columns of each dataset and their types, taken from its Bronze table.
SELECT dataset, list(column_name ORDER BY place)[:-3] AS names, list(column_type ORDER BY place)[:-3] AS types
FROM (
    SELECT 'Transactions' AS dataset, row_number() OVER () AS place, * FROM (DESCRIBE bronze_transactions)
    UNION ALL SELECT 'Inventory', row_number() OVER (), * FROM (DESCRIBE bronze_inventory)
    UNION ALL SELECT 'Product', row_number() OVER (), * FROM (DESCRIBE bronze_product)
    UNION ALL SELECT 'Store', row_number() OVER (), * FROM (DESCRIBE bronze_store)
)
GROUP BY dataset
