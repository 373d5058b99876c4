-- NULL or repeated natural keys per keyed source table.
SELECT 'businesses' AS table_name, business_id AS key_value, count(*) AS line_count FROM businesses GROUP BY business_id
  HAVING business_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'checkins', business_id, count(*) FROM checkins GROUP BY business_id HAVING business_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'users', user_id, count(*) FROM users GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'reviews', review_id, count(*) FROM reviews GROUP BY review_id HAVING review_id IS NULL OR count(*) > 1
