WITH d AS (SELECT t.transaction_date AS sale_date, count(DISTINCT t.transaction_id) AS receipts, sum(i.price) AS revenue
           FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
           WHERE t.transaction_date IS NOT NULL GROUP BY 1)
SELECT CAST(isodow(sale_date) AS INT) AS weekday, count(*) AS days, avg(receipts) AS avg_receipts,
       avg(revenue) AS avg_revenue
FROM d GROUP BY 1
