WITH m AS (SELECT message_id, count(*) AS n, min(CAST(publish_time AS DATE)) AS day FROM transaction_messages GROUP BY 1)
SELECT day, count(*) AS messages, sum(n) AS deliveries, count(*) FILTER (WHERE n >= 2) AS redelivered_messages,
       sum(n) - count(*) AS extra_deliveries
FROM m GROUP BY 1
