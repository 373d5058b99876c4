-- Distinct trimmed categories per (state, city).
WITH b AS (SELECT DISTINCT * FROM businesses),
cats AS (
  SELECT DISTINCT b.business_id, b.state, b.city, trim(t.tok) AS category
  FROM b, unnest(string_split(b.categories, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
)
SELECT l.state, l.city, coalesce(c.n, 0) AS category_count
FROM (SELECT DISTINCT state, city FROM b) l
LEFT JOIN (SELECT state, city, count(DISTINCT category) AS n FROM cats GROUP BY state, city) c
  ON c.state IS NOT DISTINCT FROM l.state AND c.city IS NOT DISTINCT FROM l.city
