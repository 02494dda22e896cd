SELECT t.customer_id, count(DISTINCT t.transaction_id) AS receipts, min(t.transaction_date) AS first_purchase,
       max(t.transaction_date) AS last_purchase, sum(i.quantity) AS units, sum(i.price) AS spend
FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
WHERE t.customer_id IS NOT NULL GROUP BY 1
