-- Distinct businesses per category.
WITH b AS (SELECT DISTINCT * FROM businesses),
cats AS (
  SELECT DISTINCT b.business_id, b.state, b.city, trim(t.tok) AS category
  FROM b, unnest(string_split(b.categories, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
)
SELECT category, count(DISTINCT business_id) AS business_count FROM cats GROUP BY category
