WITH b AS (SELECT t.transaction_date AS d, t.transaction_id, count(*) AS lines, sum(i.quantity) AS units,
                  sum(i.price) AS value
           FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
           WHERE t.transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT d AS sale_date, count(*) AS baskets, avg(lines) AS avg_lines, avg(units) AS avg_units,
       avg(value) AS avg_value, max(value) AS max_value
FROM b GROUP BY 1
