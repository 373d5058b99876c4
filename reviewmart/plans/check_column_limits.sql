-- Values beyond the target schema's text lengths and 32-bit range.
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
u AS (SELECT DISTINCT * FROM users),
friends AS (
  SELECT u.user_id, trim(t.tok) AS friend_id
  FROM u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
),
elite AS (
  SELECT u.user_id, CASE WHEN regexp_matches(trim(trim(t.tok)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(trim(t.tok)) AS INTEGER) END AS year
  FROM u, unnest(string_split(u.elite, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
),
du AS (
  SELECT CAST(CAST(CAST(('0x' || substring(md5(u.user_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS user_key, u.user_id, u.name AS first_name, CASE WHEN regexp_matches(trim(u.member_since), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$') THEN CAST(try_strptime(substring(trim(u.member_since), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(u.member_since), '^[0-9]{4}$') THEN CAST(try_strptime(trim(u.member_since) || '-01-01', '%Y-%m-%d') AS DATE) END AS created_date,
         u.average_stars, u.review_count, u.fans AS follower_count,
         coalesce(fcount.n, 0) AS friend_count, coalesce(ecount.n, 0) AS elite_year_count,
         CAST(u.compliment_hot + u.compliment_more + u.compliment_profile + u.compliment_cute + u.compliment_list + u.compliment_note + u.compliment_plain + u.compliment_cool + u.compliment_funny + u.compliment_writer + u.compliment_photos AS BIGINT) AS compliment_count,
         CAST(u.cool + u.funny + u.useful AS BIGINT) AS reaction_count
  FROM u
  LEFT JOIN (SELECT user_id, count(*) AS n FROM friends GROUP BY user_id) fcount ON fcount.user_id = u.user_id
  LEFT JOIN (SELECT user_id, count(*) AS n FROM elite GROUP BY user_id) ecount ON ecount.user_id = u.user_id
),
b AS (SELECT DISTINCT * FROM businesses),
dl AS (SELECT CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS location_key, business_id, address, postal_code, city, state FROM b),
db AS (SELECT CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key, CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS location_key, business_id, name, categories, stars FROM b),
dd AS (SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week, CAST(isoyear(d) AS INTEGER) AS iso_year
FROM (SELECT DISTINCT make_date(CAST(date_key // 10000 AS BIGINT), CAST(date_key // 100 % 100 AS BIGINT), CAST(date_key % 100 AS BIGINT)) AS d FROM (SELECT date_key FROM fc UNION ALL SELECT date_key FROM fr) WHERE date_key IS NOT NULL)),
frr AS (SELECT review_key, review_id, business_id, user_id, business_key, user_key, date_key, stars, cool, funny, useful FROM fr)
SELECT 'dim_location' AS table_name, 'address' AS column_name, 'length' AS limit_kind, count(*) FILTER (WHERE length(address) > 200) AS violation_count FROM dl
UNION ALL SELECT 'dim_location' AS table_name, 'postal_code' AS column_name, 'length' AS limit_kind, count(*) FILTER (WHERE length(postal_code) > 20) AS violation_count FROM dl
UNION ALL SELECT 'dim_location' AS table_name, 'city' AS column_name, 'length' AS limit_kind, count(*) FILTER (WHERE length(city) > 50) AS violation_count FROM dl
UNION ALL SELECT 'dim_location' AS table_name, 'state' AS column_name, 'length' AS limit_kind, count(*) FILTER (WHERE length(state) > 70) AS violation_count FROM dl
UNION ALL SELECT 'dim_business' AS table_name, 'categories' AS column_name, 'length' AS limit_kind, count(*) FILTER (WHERE length(categories) > 128) AS violation_count FROM db
UNION ALL SELECT 'dim_user' AS table_name, 'first_name' AS column_name, 'length' AS limit_kind, count(*) FILTER (WHERE length(first_name) > 70) AS violation_count FROM du
UNION ALL SELECT 'dim_user', 'friend_count', 'int_range', count(*) FILTER (WHERE friend_count < -2147483648 OR friend_count > 2147483647) FROM du
UNION ALL SELECT 'dim_user', 'compliment_count', 'int_range', count(*) FILTER (WHERE compliment_count < -2147483648 OR compliment_count > 2147483647) FROM du
UNION ALL SELECT 'dim_user', 'follower_count', 'int_range', count(*) FILTER (WHERE follower_count < -2147483648 OR follower_count > 2147483647) FROM du
UNION ALL SELECT 'dim_user', 'reaction_count', 'int_range', count(*) FILTER (WHERE reaction_count < -2147483648 OR reaction_count > 2147483647) FROM du
UNION ALL SELECT 'dim_user', 'elite_year_count', 'int_range', count(*) FILTER (WHERE elite_year_count < -2147483648 OR elite_year_count > 2147483647) FROM du
UNION ALL SELECT 'fact_checkin', 'visit_count', 'int_range', count(*) FILTER (WHERE visit_count < -2147483648 OR visit_count > 2147483647) FROM fc
