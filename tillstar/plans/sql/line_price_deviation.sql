SELECT i.transaction_id, i.product_id, i.quantity, i.price, p.price * i.quantity AS expected,
       CASE WHEN p.price * i.quantity <> 0 THEN i.price / (p.price * i.quantity) END AS ratio
FROM transaction_items i JOIN products p ON i.product_id = p.product_id
WHERE i.price IS NOT NULL AND i.quantity IS NOT NULL AND p.price IS NOT NULL
  AND abs(i.price - p.price * i.quantity) > 0.005
