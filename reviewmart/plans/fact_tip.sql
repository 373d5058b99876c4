-- Tip fact: distinct tip lines whose business and user exist.
WITH t AS (SELECT DISTINCT * FROM tips),
ft AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(coalesce(CAST(length(CAST(business_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(business_id AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(compliment_count AS VARCHAR)) AS VARCHAR) || ':' || CAST(compliment_count AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(date AS VARCHAR)) AS VARCHAR) || ':' || CAST(date AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(text AS VARCHAR)) AS VARCHAR) || ':' || CAST(text AS VARCHAR), '~') || '|' || coalesce(CAST(length(CAST(user_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(user_id AS VARCHAR), '~')), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS tip_key,
         business_id, user_id, CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key, CAST(CAST(CAST(('0x' || substring(md5(user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key,
         CAST(year(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 10000 + month(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + day(CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS date_key, CASE WHEN regexp_matches(trim(compliment_count), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(compliment_count) AS BIGINT) END AS compliment_count, text
  FROM t
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
)
SELECT * FROM ft
