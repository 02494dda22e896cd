SELECT customer_id, NULLIF(name, '') AS name, NULLIF(email, '') AS email, NULLIF(city, '') AS city,
       DATE '2025-10-15' AS signup_date
FROM customers WHERE signup_date = '10/15/2025'
