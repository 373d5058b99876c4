-- Distinct users per listed elite year.
WITH u AS (SELECT DISTINCT * FROM users),
elite AS (
  SELECT u.user_id, CASE WHEN regexp_matches(trim(trim(t.tok)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(trim(t.tok)) AS INTEGER) END AS year
  FROM u, unnest(string_split(u.elite, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
)
SELECT year, count(DISTINCT user_id) AS user_count FROM elite WHERE year IS NOT NULL GROUP BY year
