-- User id to user key.
SELECT DISTINCT user_id, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key FROM users
