WITH transactions AS ${silver_transactions_full}, product AS ${silver_product_full}
FROM ${product_mart}
