SELECT CAST(customer_id AS VARCHAR) AS customer_id, NULLIF(name, '') AS name, NULLIF(email, '') AS email,
       NULLIF(city, '') AS city, NULLIF(signup_date, '') AS signup_date
FROM customers WHERE signup_date = '10/15/2025'
