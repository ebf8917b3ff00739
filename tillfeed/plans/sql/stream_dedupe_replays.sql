SELECT DISTINCT * FROM price_messages
