SELECT transaction_id, count(*) AS copies, count(DISTINCT transaction_date) AS distinct_dates,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT transaction_date) > 1
         OR count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
FROM transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
