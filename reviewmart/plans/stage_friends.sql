-- One directed edge per listed friend.
WITH u AS (SELECT DISTINCT * FROM users),
friends AS (
  SELECT u.user_id, trim(t.tok) AS friend_id
  FROM u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
)
SELECT user_id, friend_id FROM friends
