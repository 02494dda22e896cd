WITH ri AS (SELECT DISTINCT transaction_id AS r, product_id AS p FROM transaction_items
            WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT transaction_id) AS n FROM transaction_items WHERE transaction_id IS NOT NULL),
per AS (SELECT p, count(*) AS n FROM ri GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS receipts
          FROM ri a JOIN ri b ON a.r = b.r AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, receipts,
       receipts * CAST((SELECT n FROM total) AS DOUBLE) / (pa.n * pb.n) AS lift
FROM pairs JOIN per pa ON pa.p = product_a JOIN per pb ON pb.p = product_b
