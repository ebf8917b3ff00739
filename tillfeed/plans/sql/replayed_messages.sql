SELECT "topic", "partition", "offset", count(*) AS copies FROM price_messages GROUP BY ALL HAVING count(*) > 1
