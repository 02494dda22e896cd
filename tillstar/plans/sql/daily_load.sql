SELECT 'fact_sales' AS table_name, count(*) AS row_count
FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
WHERE t.transaction_date = DATE '2025-10-15'
UNION ALL SELECT 'dim_customers', count(*) FROM customers WHERE signup_date = '10/15/2025'
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'dim_dates', count(*) FROM transactions WHERE transaction_date = DATE '2025-10-15'
UNION ALL SELECT 'dim_campaigns', count(*) FROM marketing_campaigns WHERE start_date = DATE '2025-10-15'
