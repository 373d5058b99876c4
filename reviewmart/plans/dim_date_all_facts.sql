-- Calendar of the days in the check-in, review and tip facts.
WITH c AS (SELECT DISTINCT * FROM checkins),
visits AS (
  SELECT CASE WHEN c.business_id IN (SELECT business_id FROM businesses) THEN c.business_id END AS business_id, t.tok
  FROM c, unnest(string_split(c.date, ',')) AS t(tok)
),
fc AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(coalesce(CAST(length(CAST(business_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(business_id AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(date_key AS VARCHAR)) AS VARCHAR) || ':' || CAST(date_key AS VARCHAR), '~')), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS checkin_key, business_id, CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key,
         date_key, visit_count
  FROM (SELECT business_id, CAST(year(CASE WHEN regexp_matches(substring(ltrim(tok, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(tok, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 10000 + month(CASE WHEN regexp_matches(substring(ltrim(tok, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(tok, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + day(CASE WHEN regexp_matches(substring(ltrim(tok, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(tok, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS date_key, count(*) AS visit_count FROM visits GROUP BY ALL)
),
r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(review_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS review_key, review_id, business_id, user_id,
         CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key,
         CAST(year(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 10000 + month(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + day(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS date_key, stars, cool, funny, CASE WHEN regexp_matches(trim(useful), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(useful) AS BIGINT) END AS useful, text
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
t AS (SELECT DISTINCT * FROM tips),
ft AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(coalesce(CAST(length(CAST(business_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(business_id AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(compliment_count AS VARCHAR)) AS VARCHAR) || ':' || CAST(compliment_count AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(date AS VARCHAR)) AS VARCHAR) || ':' || CAST(date AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(text AS VARCHAR)) AS VARCHAR) || ':' || CAST(text AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(user_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(user_id AS VARCHAR), '~')), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS tip_key,
         business_id, user_id, CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key,
         CAST(year(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 10000 + month(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + day(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS date_key, CASE WHEN regexp_matches(trim(compliment_count), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(compliment_count) AS BIGINT) END AS compliment_count, text
  FROM t
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week, CAST(isoyear(d) AS INTEGER) AS iso_year
FROM (SELECT DISTINCT make_date(CAST(date_key // 10000 AS BIGINT), CAST(date_key // 100 % 100 AS BIGINT), CAST(date_key % 100 AS BIGINT)) AS d FROM (SELECT date_key FROM fc UNION ALL SELECT date_key FROM fr UNION ALL SELECT date_key FROM ft) WHERE date_key IS NOT NULL)
