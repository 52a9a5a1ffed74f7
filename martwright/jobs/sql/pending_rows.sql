SELECT * FROM feed_rows WHERE loaded_at >= TIMESTAMP '2023-11-01'
