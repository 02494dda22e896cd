WITH d AS (SELECT t.transaction_date AS sale_date, sum(i.price) AS revenue
           FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
           WHERE t.transaction_date IS NOT NULL GROUP BY 1)
SELECT sale_date, revenue,
       sum(revenue) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date,
       sum(revenue) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS to_date
FROM d
