SELECT * FROM price_messages
