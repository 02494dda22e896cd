-- Two runs of 2025-10-15 into an empty warehouse; the second adds the fact rows holding a NULL
-- and fails only when a key repeated in a day's slice is already stored.
WITH cand AS (SELECT t.transaction_id, t.customer_id, i.product_id, i.quantity, i.price
              FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
              WHERE t.transaction_date = DATE '2025-10-15'),
c AS (SELECT * FROM customers WHERE signup_date = '10/15/2025'),
t AS (SELECT * FROM transactions WHERE transaction_date = DATE '2025-10-15'),
m AS (SELECT * FROM marketing_campaigns WHERE start_date = DATE '2025-10-15'),
fails AS (SELECT (EXISTS (SELECT customer_id FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
               OR EXISTS (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)
               OR EXISTS (SELECT transaction_id FROM t WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
               OR EXISTS (SELECT campaign_id FROM m GROUP BY campaign_id HAVING count(*) > 1)) AS failed),
first AS (SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM cand) AS n
          UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM c)
          UNION ALL SELECT 'dim_products', (SELECT count(*) FROM products)
          UNION ALL SELECT 'dim_dates', (SELECT count(*) FROM t)
          UNION ALL SELECT 'dim_campaigns', (SELECT count(*) FROM m)),
nulls AS (SELECT count(*) AS n FROM cand WHERE transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL
          OR quantity IS NULL OR price IS NULL)
SELECT table_name, n AS rows_first,
       n + CASE WHEN table_name = 'fact_sales' AND NOT (SELECT failed FROM fails) THEN (SELECT n FROM nulls)
                WHEN table_name = 'dim_customers' AND NOT (SELECT failed FROM fails)
                  THEN (SELECT count(*) FROM c WHERE customer_id IS NULL)
                WHEN table_name = 'dim_dates' AND NOT (SELECT failed FROM fails)
                  THEN (SELECT count(*) FROM t WHERE transaction_id IS NULL)
                ELSE 0 END AS rows_second,
       (SELECT failed FROM fails) AS failed
FROM first
