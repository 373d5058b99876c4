-- Duplicate, self, reciprocal, one-way and dangling friend edge counts.
WITH u AS (SELECT DISTINCT * FROM users),
friends AS (
  SELECT u.user_id, trim(t.tok) AS friend_id
  FROM u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
),
d AS (SELECT DISTINCT user_id, friend_id FROM friends),
p AS (SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, count(*) AS dirs
      FROM d WHERE user_id <> friend_id GROUP BY ALL)
SELECT (SELECT count(*) FROM friends) AS edge_rows,
       (SELECT count(*) FROM d) AS distinct_edges,
       (SELECT count(*) FROM friends) - (SELECT count(*) FROM d) AS duplicate_rows,
       (SELECT count(*) FROM d WHERE user_id = friend_id) AS self_edges,
       (SELECT count(*) FROM p WHERE dirs = 2) AS reciprocal_pairs,
       (SELECT count(*) FROM p WHERE dirs = 1) AS one_way_pairs,
       (SELECT count(*) FROM d WHERE friend_id NOT IN (SELECT user_id FROM users)) AS dangling_edges
