SELECT 'transactions' AS table_name, transaction_date AS business_date, _loaded_at FROM ${silver_transactions_full}
UNION ALL
SELECT 'inventory', inventory_date, _loaded_at FROM ${silver_inventory_full}
