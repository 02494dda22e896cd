SELECT transaction_id, min(customer_id) AS customer_id, min(transaction_date) AS transaction_date
FROM transactions
WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM transaction_items WHERE transaction_id IS NOT NULL)
GROUP BY 1
