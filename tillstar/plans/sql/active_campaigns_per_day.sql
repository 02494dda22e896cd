WITH days AS (SELECT DISTINCT transaction_date AS day FROM transactions WHERE transaction_date IS NOT NULL)
SELECT d.day, lower(trim(c.channel)) AS channel, count(*) AS active_campaigns
FROM days d JOIN marketing_campaigns c
  ON c.start_date IS NOT NULL AND c.start_date <= d.day AND (c.end_date IS NULL OR d.day <= c.end_date)
GROUP BY 1, 2
