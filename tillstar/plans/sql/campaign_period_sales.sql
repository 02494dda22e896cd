WITH lines AS (SELECT t.transaction_id, t.transaction_date AS d, i.price
               FROM transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
               WHERE t.transaction_date IS NOT NULL),
last_day AS (SELECT max(d) AS d FROM lines),
hits AS (SELECT c.campaign_id, l.transaction_id, l.price
         FROM marketing_campaigns c JOIN lines l
           ON c.start_date IS NOT NULL AND l.d >= c.start_date
          AND l.d <= coalesce(c.end_date, (SELECT d FROM last_day)))
SELECT c.campaign_id, lower(trim(c.channel)) AS channel,
       CASE WHEN c.start_date IS NOT NULL AND c.end_date >= c.start_date
            THEN CAST(datediff('day', c.start_date, c.end_date) + 1 AS INT) END AS days,
       count(h.campaign_id) AS lines, count(DISTINCT h.transaction_id) AS receipts,
       coalesce(sum(h.price), 0.0) AS revenue
FROM marketing_campaigns c LEFT JOIN hits h ON c.campaign_id = h.campaign_id
GROUP BY c.campaign_id, c.channel, c.start_date, c.end_date
