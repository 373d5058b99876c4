-- The five most listed categories per state.
WITH b AS (SELECT DISTINCT * FROM businesses),
cats AS (
  SELECT DISTINCT b.business_id, b.state, b.city, trim(t.tok) AS category
  FROM b, unnest(string_split(b.categories, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
),
counts AS (SELECT state, category, count(DISTINCT business_id) AS business_count FROM cats GROUP BY state, category),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY business_count DESC, category) AS INTEGER) AS rank
           FROM counts)
SELECT state, rank, category, business_count FROM ranked WHERE rank <= 5
