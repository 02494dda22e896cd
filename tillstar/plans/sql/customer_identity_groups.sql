WITH RECURSIVE e AS (SELECT DISTINCT customer_id AS n, lower(trim(email)) AS a FROM customers
                     WHERE customer_id IS NOT NULL AND email IS NOT NULL
                       AND length(lower(trim(email))) > 0 AND contains(lower(trim(email)), '@')),
nn AS (SELECT DISTINCT x.n AS src, y.n AS dst FROM e x JOIN e y ON x.a = y.a),
reach(src, dst) AS (SELECT src, dst FROM nn UNION SELECT r.src, nn.dst FROM reach r JOIN nn ON r.dst = nn.src)
SELECT src AS customer_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY 1
