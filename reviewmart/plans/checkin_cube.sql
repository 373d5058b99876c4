-- Visits and distinct businesses over every subset of (state, year).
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
b AS (SELECT DISTINCT * FROM businesses),
cmart AS (
  SELECT fc.business_id, fc.visit_count, b.name AS business_name, b.city, b.state, make_date(CAST(fc.date_key // 10000 AS BIGINT), CAST(fc.date_key // 100 % 100 AS BIGINT), CAST(fc.date_key % 100 AS BIGINT)) AS date,
         CAST(year(make_date(CAST(fc.date_key // 10000 AS BIGINT), CAST(fc.date_key // 100 % 100 AS BIGINT), CAST(fc.date_key % 100 AS BIGINT))) AS INTEGER) AS year, CAST(month(make_date(CAST(fc.date_key // 10000 AS BIGINT), CAST(fc.date_key // 100 % 100 AS BIGINT), CAST(fc.date_key % 100 AS BIGINT))) AS INTEGER) AS month,
         CAST(weekofyear(make_date(CAST(fc.date_key // 10000 AS BIGINT), CAST(fc.date_key // 100 % 100 AS BIGINT), CAST(fc.date_key % 100 AS BIGINT))) AS INTEGER) AS week
  FROM fc LEFT JOIN b ON b.business_id = fc.business_id
)
SELECT state, year, CAST(grouping(state, year) AS INTEGER) AS grouping_level, CAST(sum(visit_count) AS BIGINT) AS visit_count,
       count(DISTINCT business_id) AS business_count
FROM cmart GROUP BY CUBE (state, year)
