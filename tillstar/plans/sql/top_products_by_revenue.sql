WITH m AS (
  SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, i.product_id,
         sum(i.quantity) AS units, sum(i.price) AS revenue
  FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
  WHERE t.transaction_date IS NOT NULL AND i.product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, product_id) AS INT) AS rank FROM m)
SELECT r.month, r.rank, r.product_id, p.product_name, r.units, r.revenue
FROM r LEFT JOIN products p ON r.product_id = p.product_id WHERE r.rank <= 10
