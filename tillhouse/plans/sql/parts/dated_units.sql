-- Expects the four loaded_ tables. The date and units of every row of the Silver facts and the marts.
WITH transactions AS ${cleaned_transactions}, inventory AS ${cleaned_inventory}
SELECT 'gold' AS layer, mart AS table_name, business_date, units FROM ${all_mart_rows}
UNION ALL SELECT 'silver', 'transactions', transaction_date, quantity_sold FROM transactions
UNION ALL SELECT 'silver', 'inventory', inventory_date, onhand_qty FROM inventory
