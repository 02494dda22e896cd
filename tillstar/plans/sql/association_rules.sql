WITH ri AS (SELECT DISTINCT transaction_id AS r, product_id AS p FROM transaction_items
            WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT transaction_id) AS n FROM transaction_items WHERE transaction_id IS NOT NULL),
need AS (SELECT ceil(0.005 * n - 1e-9) AS k FROM total),
s1 AS (SELECT [p] AS items, count(*) AS receipts FROM ri GROUP BY p),
f1 AS (SELECT s1.* FROM s1, need WHERE receipts >= k),
ri1 AS (SELECT ri.* FROM ri WHERE [p] IN (SELECT items FROM f1)),
s2 AS (SELECT [a.p, b.p] AS items, count(*) AS receipts FROM ri1 a JOIN ri1 b ON a.r = b.r AND a.p < b.p GROUP BY a.p, b.p),
f2 AS (SELECT s2.* FROM s2, need WHERE receipts >= k),
s3 AS (SELECT [a.p, b.p, c.p] AS items, count(*) AS receipts
       FROM ri1 a JOIN ri1 b ON a.r = b.r AND a.p < b.p JOIN ri1 c ON b.r = c.r AND b.p < c.p
       WHERE [a.p, b.p] IN (SELECT items FROM f2) GROUP BY a.p, b.p, c.p),
f3 AS (SELECT s3.* FROM s3, need WHERE receipts >= k),
freq AS (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3),
rules AS (
  SELECT [items[1]] AS antecedent, [items[2]] AS consequent, receipts FROM f2
  UNION ALL SELECT [items[2]], [items[1]], receipts FROM f2
  UNION ALL SELECT [items[1]], [items[2], items[3]], receipts FROM f3
  UNION ALL SELECT [items[2]], [items[1], items[3]], receipts FROM f3
  UNION ALL SELECT [items[3]], [items[1], items[2]], receipts FROM f3
  UNION ALL SELECT [items[1], items[2]], [items[3]], receipts FROM f3
  UNION ALL SELECT [items[1], items[3]], [items[2]], receipts FROM f3
  UNION ALL SELECT [items[2], items[3]], [items[1]], receipts FROM f3)
SELECT r.antecedent, r.consequent, r.receipts, r.receipts / a.receipts AS confidence,
       (r.receipts / a.receipts) / (c.receipts / (SELECT n FROM total)) AS lift
FROM rules r JOIN freq a ON a.items = r.antecedent JOIN freq c ON c.items = r.consequent
WHERE r.receipts / a.receipts >= 0.2
