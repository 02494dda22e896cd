SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, lower(trim(p.category)) AS category,
       count(*) AS lines, sum(i.quantity) AS units, sum(i.price) AS revenue
FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
LEFT JOIN products p ON i.product_id = p.product_id
WHERE t.transaction_date IS NOT NULL GROUP BY 1, 2
