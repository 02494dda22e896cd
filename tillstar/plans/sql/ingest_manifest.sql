SELECT 'customers' AS table_name, count(*) AS row_count, 5 AS column_count FROM customers WHERE signup_date = '10/15/2025'
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'transactions', count(*), 3 FROM transactions WHERE transaction_date = DATE '2025-10-15'
UNION ALL SELECT 'transaction_items', count(*), 4 FROM transaction_items
UNION ALL SELECT 'marketing_campaigns', count(*), 5 FROM marketing_campaigns WHERE start_date = DATE '2025-10-15'
