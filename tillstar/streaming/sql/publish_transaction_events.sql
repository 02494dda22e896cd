SELECT t.transaction_id, t.customer_id, i.product_id, i.quantity, i.price,
       strftime(CAST(t.transaction_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
