SELECT transaction_date AS sale_date, count(DISTINCT transaction_id) AS receipts,
       count(DISTINCT CASE WHEN customer_id <> 1 THEN customer_id END) AS buyers,
       count(DISTINCT CASE WHEN customer_id IS NULL THEN transaction_id END) AS anonymous_receipts,
       count(DISTINCT CASE WHEN customer_id = 1 THEN transaction_id END) AS guest_receipts
FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1
