-- Businesses, reviews and mean stars per category.
WITH r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(review_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS review_key, review_id, business_id, user_id,
         CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key,
         CAST(year(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 10000 + month(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + day(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS date_key, stars, cool, funny, CASE WHEN regexp_matches(trim(useful), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(useful) AS BIGINT) END AS useful, text
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
b AS (SELECT DISTINCT * FROM businesses),
cats AS (
  SELECT DISTINCT b.business_id, trim(t.tok) AS category
  FROM b, unnest(string_split(b.categories, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
)
SELECT c.category, count(DISTINCT c.business_id) AS business_count, count(fr.review_id) AS review_count,
       avg(fr.stars) AS avg_stars
FROM cats c LEFT JOIN fr ON fr.business_id = c.business_id
GROUP BY c.category
