-- All location measures per place; spellings of a city that differ in case or outer blanks are one.
WITH r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT review_id, business_id, user_id, stars, text,
         CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') IS NOT NULL
       THEN CAST(replace(substring(ltrim(date, ' '), 1, 10), '-', '') AS INTEGER) END AS date_key
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
visits AS (
  SELECT c.business_id, t.tok
  FROM (SELECT DISTINCT * FROM checkins) c, unnest(string_split(c.date, ',')) AS t(tok)
),
b AS (SELECT DISTINCT * FROM businesses),
p AS (
  SELECT business_id, coalesce('=' || state, '') AS s, lower(trim(coalesce(city, ''))) AS c, state, nullif(trim(city), '') AS spelling,
         categories, ltrim(attributes.BusinessParking) LIKE '{%' AND regexp_matches(attributes.BusinessParking, ':\s*True\b') AS parking
  FROM b
),
spelled AS (
  SELECT s, c, spelling, row_number() OVER (PARTITION BY s, c ORDER BY count(*) DESC, spelling) AS place
  FROM p GROUP BY s, c, spelling
),
cats AS (
  SELECT p.s, p.c, count(DISTINCT trim(t.tok)) AS n FROM p, unnest(string_split(p.categories, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' GROUP BY p.s, p.c
),
v AS (SELECT p.s, p.c, count(*) AS n FROM visits JOIN p ON p.business_id = visits.business_id GROUP BY p.s, p.c),
rv AS (SELECT p.s, p.c, count(DISTINCT fr.user_id) AS n FROM fr JOIN p ON p.business_id = fr.business_id GROUP BY p.s, p.c),
rated AS (
  SELECT p.s, p.c, p.business_id, row_number() OVER (PARTITION BY p.s, p.c ORDER BY avg(fr.stars) DESC, count(*) DESC, p.business_id) AS place
  FROM fr JOIN p ON p.business_id = fr.business_id WHERE fr.stars IS NOT NULL GROUP BY p.s, p.c, p.business_id
)
SELECT any_value(p.state) AS state, any_value(spelled.spelling) AS city, count(*) AS business_count,
       count(*) FILTER (WHERE p.parking) AS parking_count,
       coalesce(any_value(cats.n), 0) AS category_count, coalesce(any_value(v.n), 0) AS visit_count,
       coalesce(any_value(rv.n), 0) AS reviewer_count, any_value(rated.business_id) AS best_business_id
FROM p
JOIN spelled ON spelled.s = p.s AND spelled.c = p.c AND spelled.place = 1
LEFT JOIN cats ON cats.s = p.s AND cats.c = p.c
LEFT JOIN v ON v.s = p.s AND v.c = p.c
LEFT JOIN rv ON rv.s = p.s AND rv.c = p.c
LEFT JOIN rated ON rated.s = p.s AND rated.c = p.c AND rated.place = 1
GROUP BY p.s, p.c
