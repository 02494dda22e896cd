SELECT 'item_without_transaction' AS check_name, count(*) AS bad_rows, count(DISTINCT transaction_id) AS distinct_keys
FROM transaction_items WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL)
UNION ALL
SELECT 'item_without_product', count(*), count(DISTINCT product_id) FROM transaction_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'transaction_without_customer', count(*), count(DISTINCT customer_id) FROM transactions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
