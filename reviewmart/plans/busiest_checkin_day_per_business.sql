-- Busiest check-in day and total visits per known business.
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
d AS (SELECT business_id, make_date(CAST(date_key // 10000 AS BIGINT), CAST(date_key // 100 % 100 AS BIGINT), CAST(date_key % 100 AS BIGINT)) AS day, visit_count FROM fc WHERE business_id IS NOT NULL AND date_key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY visit_count DESC, day) AS rn,
                  sum(visit_count) OVER (PARTITION BY business_id) AS total FROM d)
SELECT business_id, day AS busiest_date, visit_count, CAST(total AS BIGINT) AS total_visits FROM ranked WHERE rn = 1
