-- Users per number of friend-list entries.
WITH u AS (SELECT DISTINCT * FROM users),
friends AS (
  SELECT u.user_id, trim(t.tok) AS friend_id
  FROM u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
),
deg AS (SELECT ids.user_id, count(f.user_id) AS degree FROM (SELECT DISTINCT user_id FROM users) ids
        LEFT JOIN friends f ON f.user_id = ids.user_id GROUP BY ids.user_id)
SELECT degree, count(*) AS user_count FROM deg GROUP BY degree
