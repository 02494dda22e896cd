SELECT customer_id, name, email, city, signup_date FROM customers WHERE signup_date = '10/15/2025'
