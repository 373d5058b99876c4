-- Review lines per distinct user, 0 when none.
SELECT u.user_id, count(r.user_id) AS review_lines
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN reviews r ON r.user_id = u.user_id GROUP BY u.user_id
