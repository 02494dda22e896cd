SELECT 'stg_customers' AS table_name, count(*) AS row_count, 5 AS column_count FROM customers WHERE signup_date = '10/15/2025'
UNION ALL SELECT 'stg_products', count(*), 4 FROM products
UNION ALL SELECT 'stg_transactions', count(*), 3 FROM transactions WHERE transaction_date = DATE '2025-10-15'
UNION ALL SELECT 'stg_transaction_items', count(*), 4 FROM transaction_items
UNION ALL SELECT 'stg_marketing_campaigns', count(*), 5 FROM marketing_campaigns WHERE start_date = DATE '2025-10-15'
