SELECT transaction_id, customer_id, transaction_date FROM transactions WHERE transaction_date = DATE '2025-10-15'
