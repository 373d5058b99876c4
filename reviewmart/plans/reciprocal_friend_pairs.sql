-- Pairs of users who list each other.
WITH u AS (SELECT DISTINCT * FROM users),
friends AS (
  SELECT u.user_id, trim(t.tok) AS friend_id
  FROM u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
)
SELECT DISTINCT a.user_id AS user_a, a.friend_id AS user_b
FROM friends a JOIN friends b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
WHERE a.user_id < a.friend_id
