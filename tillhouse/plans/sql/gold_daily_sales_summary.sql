WITH transactions AS ${silver_transactions_full}, store AS ${silver_store_full}
FROM ${sales_mart}
