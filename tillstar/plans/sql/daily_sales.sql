SELECT t.transaction_date AS sale_date, count(DISTINCT t.transaction_id) AS receipts, count(*) AS lines,
       sum(i.quantity) AS units, sum(i.price) AS revenue
FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
WHERE t.transaction_date IS NOT NULL GROUP BY 1
