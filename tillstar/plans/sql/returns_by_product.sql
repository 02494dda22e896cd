SELECT product_id, count(*) AS return_lines, sum(-quantity) AS returned_units, sum(-price) AS refunded
FROM transaction_items WHERE quantity < 0 AND product_id IS NOT NULL GROUP BY 1
