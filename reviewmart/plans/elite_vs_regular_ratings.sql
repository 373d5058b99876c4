-- Reviews and mean stars per year, elite authors against the rest.
WITH r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(review_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS review_key, review_id, business_id, user_id,
         CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key,
         CAST(year(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 10000 + month(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + day(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS date_key, stars, cool, funny, CASE WHEN regexp_matches(trim(useful), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(useful) AS BIGINT) END AS useful, text
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
u AS (SELECT DISTINCT * FROM users),
elite AS (
  SELECT u.user_id, CASE WHEN regexp_matches(trim(trim(t.tok)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(trim(t.tok)) AS INTEGER) END AS year
  FROM u, unnest(string_split(u.elite, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
),
d AS (SELECT user_id, stars, CAST(date_key // 10000 AS INTEGER) AS year FROM fr WHERE date_key IS NOT NULL),
e AS (SELECT DISTINCT user_id, year FROM elite WHERE year IS NOT NULL)
SELECT d.year, e.user_id IS NOT NULL AS is_elite, count(*) AS review_count, avg(d.stars) AS avg_stars
FROM d LEFT JOIN e ON e.user_id = d.user_id AND e.year = d.year
GROUP BY ALL
