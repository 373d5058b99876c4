-- Tips as read back from CSV: every row unchanged.
SELECT business_id, compliment_count, date, text, user_id FROM tips
