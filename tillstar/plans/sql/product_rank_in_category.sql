WITH r AS (SELECT i.product_id, sum(i.price) AS revenue
           FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
           WHERE i.product_id IS NOT NULL GROUP BY 1),
c AS (SELECT r.product_id, lower(trim(p.category)) AS category, r.revenue
      FROM r LEFT JOIN products p ON r.product_id = p.product_id)
SELECT product_id, category, revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INT) AS rank,
       CASE WHEN revenue IS NOT NULL AND sum(revenue) OVER (PARTITION BY category) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY category) END AS share
FROM c
