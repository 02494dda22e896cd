WITH states AS (
    SELECT customer_id, name, email, city,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(signup_date, '%m/%d/%Y')::DATE END AS day
    FROM customers WHERE customer_id IS NOT NULL),
kept AS (
    SELECT customer_id, coalesce(day, DATE '0001-01-01') AS day, city FROM states
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY email DESC NULLS LAST, name DESC NULLS LAST, city DESC NULLS LAST) = 1),
spans AS (
    SELECT customer_id, city, CASE WHEN row_number() OVER w = 1 THEN DATE '0001-01-01' ELSE day END AS since,
           coalesce(lead(day) OVER w, DATE '9999-12-31') AS until
    FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY day))
SELECT t.transaction_id, t.transaction_date AS sale_date, t.customer_id, s.city, i.product_id, p.product_name, p.category, i.quantity,
       i.price AS total_price,
       (SELECT count(*) FROM marketing_campaigns c
        WHERE c.start_date <= t.transaction_date AND (c.end_date IS NULL OR c.end_date >= t.transaction_date)) AS campaigns
FROM transactions t JOIN transaction_items i USING (transaction_id)
LEFT JOIN spans s ON s.customer_id = t.customer_id AND s.since <= coalesce(t.transaction_date, DATE '9999-12-30')
    AND coalesce(t.transaction_date, DATE '9999-12-30') < s.until
LEFT JOIN products p ON p.product_id = i.product_id
