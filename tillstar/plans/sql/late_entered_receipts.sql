WITH w AS (SELECT transaction_id, transaction_date,
                  max(transaction_date) OVER (ORDER BY transaction_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
           FROM transactions WHERE transaction_date IS NOT NULL AND transaction_id IS NOT NULL)
SELECT transaction_id, transaction_date, high_water, CAST(datediff('day', transaction_date, high_water) AS INT) AS days_late
FROM w WHERE transaction_date < high_water
