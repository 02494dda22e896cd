SELECT 'customers' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS extra_copies FROM customers
UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
UNION ALL SELECT 'transactions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) FROM transactions
UNION ALL SELECT 'transaction_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_items)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_items)) FROM transaction_items
UNION ALL SELECT 'marketing_campaigns', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) FROM marketing_campaigns
