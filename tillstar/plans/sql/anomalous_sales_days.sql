WITH d AS (SELECT t.transaction_date AS sale_date, sum(i.price) AS revenue
           FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
           WHERE t.transaction_date IS NOT NULL GROUP BY 1),
w AS (SELECT sale_date, revenue,
             list(revenue) OVER (PARTITION BY isodow(sale_date) ORDER BY sale_date
                                 ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS prev
      FROM d),
b AS (SELECT sale_date, revenue, prev, list_aggregate(prev, 'median') AS baseline FROM w WHERE len(prev) >= 4),
m AS (SELECT *, list_aggregate(list_transform(prev, lambda x: abs(x - baseline)), 'median') AS mad FROM b)
SELECT sale_date, revenue, baseline, CASE WHEN mad <> 0 THEN (revenue - baseline) / mad END AS score,
       abs(CASE WHEN mad <> 0 THEN (revenue - baseline) / mad END) > 5 AS flagged
FROM m
