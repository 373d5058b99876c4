-- Trailing 90-day reviews and mean stars per business and review day.
WITH r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(review_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS review_key, review_id, business_id, user_id,
         CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key,
         CAST(year(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 10000 + month(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + day(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS date_key, stars, cool, funny, CASE WHEN regexp_matches(trim(useful), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(useful) AS BIGINT) END AS useful, text
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
d AS (SELECT business_id, make_date(CAST(date_key // 10000 AS BIGINT), CAST(date_key // 100 % 100 AS BIGINT), CAST(date_key % 100 AS BIGINT)) AS review_date, stars FROM fr WHERE date_key IS NOT NULL)
SELECT x.business_id, x.review_date,
       (SELECT count(*) FROM d y WHERE y.business_id = x.business_id AND y.review_date BETWEEN x.review_date - 89 AND x.review_date) AS window_count,
       (SELECT avg(stars) FROM d y WHERE y.business_id = x.business_id AND y.review_date BETWEEN x.review_date - 89 AND x.review_date) AS window_avg_stars
FROM (SELECT DISTINCT business_id, review_date FROM d) x
