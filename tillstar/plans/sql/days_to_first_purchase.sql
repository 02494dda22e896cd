WITH p AS (SELECT customer_id,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
         try_cast(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' ||
                  lpad(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' ||
                  lpad(regexp_extract(signup_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE)
       END AS d FROM customers),
s AS (SELECT customer_id, min(d) AS signup_day FROM p GROUP BY 1 HAVING min(d) IS NOT NULL),
f AS (SELECT customer_id, min(transaction_date) AS first_purchase FROM transactions
      WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT s.customer_id, s.signup_day, f.first_purchase,
       CAST(datediff('day', s.signup_day, f.first_purchase) AS INT) AS days_to_first
FROM s LEFT JOIN f ON s.customer_id = f.customer_id
