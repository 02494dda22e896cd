WITH cities AS (
  SELECT customer_id,
         CASE WHEN count(DISTINCT lower(trim(city))) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1
              THEN 'ambiguous' ELSE min(lower(trim(city))) END AS city
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.city, count(DISTINCT t.customer_id) AS buyers, count(DISTINCT t.transaction_id) AS receipts,
       sum(i.price) AS revenue
FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
LEFT JOIN cities c ON t.customer_id = c.customer_id
GROUP BY 1
