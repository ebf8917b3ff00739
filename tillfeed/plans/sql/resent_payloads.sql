WITH p AS (SELECT DISTINCT "topic", "partition", "offset", value, "timestamp" FROM price_messages WHERE value IS NOT NULL)
SELECT decode(value) AS value, count(*) AS deliveries, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM p GROUP BY value HAVING count(*) >= 2
