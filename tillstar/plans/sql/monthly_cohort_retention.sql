WITH p AS (SELECT DISTINCT t.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month
           FROM transactions t
           WHERE t.customer_id IS NOT NULL AND t.transaction_date IS NOT NULL
             AND t.transaction_id IN (SELECT transaction_id FROM transaction_items WHERE transaction_id IS NOT NULL)),
c AS (SELECT customer_id, min(month) AS cohort_month FROM p GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, p.month) AS INT) AS month_offset,
       count(*) AS active_customers, s.cohort_size
FROM p JOIN c ON p.customer_id = c.customer_id JOIN s ON c.cohort_month = s.cohort_month
GROUP BY 1, 2, 4
