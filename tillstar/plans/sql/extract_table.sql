SELECT transaction_id, product_id, quantity, price FROM transaction_items
