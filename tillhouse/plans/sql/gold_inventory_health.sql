WITH inventory AS ${silver_inventory_full}, store AS ${silver_store_full}, product AS ${silver_product_full}
FROM ${stock_mart}
