-- Review ids with the key of a known user.
SELECT r.user_id, r.review_id, k.user_key
FROM reviews r JOIN (SELECT DISTINCT user_id, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key FROM users) k ON k.user_id = r.user_id
