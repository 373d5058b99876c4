-- References to unknown businesses or users.
WITH u AS (SELECT DISTINCT * FROM users),
friends AS (
  SELECT u.user_id, trim(t.tok) AS friend_id
  FROM u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
),
r AS (SELECT DISTINCT * FROM reviews), c AS (SELECT DISTINCT * FROM checkins), t AS (SELECT DISTINCT * FROM tips),
refs AS (
  SELECT 'reviews.business_id' AS relation, business_id AS id FROM r WHERE business_id NOT IN (SELECT business_id FROM businesses)
  UNION ALL SELECT 'checkins.business_id', business_id FROM c WHERE business_id NOT IN (SELECT business_id FROM businesses)
  UNION ALL SELECT 'tips.business_id', business_id FROM t WHERE business_id NOT IN (SELECT business_id FROM businesses)
  UNION ALL SELECT 'reviews.user_id', user_id FROM r WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'tips.user_id', user_id FROM t WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'users.friends', friend_id FROM friends WHERE friend_id NOT IN (SELECT user_id FROM users)
)
SELECT relation, id AS missing_id, count(*) AS ref_count FROM refs WHERE id IS NOT NULL GROUP BY relation, id
