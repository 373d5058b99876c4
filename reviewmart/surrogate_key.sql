-- Distinct user ids with their hashed key.
SELECT user_id, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key FROM (SELECT DISTINCT user_id FROM users)
