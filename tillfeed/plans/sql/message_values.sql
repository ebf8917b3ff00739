SELECT DISTINCT "topic", "partition", "offset", decode(value) AS value FROM price_messages
