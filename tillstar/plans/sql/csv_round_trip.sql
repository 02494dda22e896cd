SELECT product_id, NULLIF(product_name, '') AS product_name, NULLIF(category, '') AS category, price FROM products
