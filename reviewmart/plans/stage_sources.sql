-- Row counts of the four staged tables.
WITH u AS (SELECT DISTINCT * FROM users),
friends AS (
  SELECT u.user_id, trim(t.tok) AS friend_id
  FROM u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
),

elite AS (
  SELECT u.user_id, CASE WHEN regexp_matches(trim(trim(t.tok)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(trim(t.tok)) AS INTEGER) END AS year
  FROM u, unnest(string_split(u.elite, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
)
SELECT 'staged_users' AS table_name, (SELECT count(*) FROM u) AS row_count
UNION ALL SELECT 'staged_friends', (SELECT count(*) FROM friends)
UNION ALL SELECT 'staged_elite', (SELECT count(*) FROM elite)
UNION ALL SELECT 'staged_reviews', (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
