-- Reviews and mean stars per (state, city) and month.
WITH r AS (SELECT DISTINCT * FROM reviews),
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
mart AS (
  SELECT fr.review_id, fr.stars, fr.cool, fr.funny, fr.useful, fr.business_id, b.name AS business_name, b.categories,
         b.city, b.state, b.postal_code, fr.user_id, du.first_name, make_date(CAST(fr.date_key // 10000 AS BIGINT), CAST(fr.date_key // 100 % 100 AS BIGINT), CAST(fr.date_key % 100 AS BIGINT)) AS date,
         CAST(year(make_date(CAST(fr.date_key // 10000 AS BIGINT), CAST(fr.date_key // 100 % 100 AS BIGINT), CAST(fr.date_key % 100 AS BIGINT))) AS INTEGER) AS year, CAST(month(make_date(CAST(fr.date_key // 10000 AS BIGINT), CAST(fr.date_key // 100 % 100 AS BIGINT), CAST(fr.date_key % 100 AS BIGINT))) AS INTEGER) AS month,
         CAST(weekofyear(make_date(CAST(fr.date_key // 10000 AS BIGINT), CAST(fr.date_key // 100 % 100 AS BIGINT), CAST(fr.date_key % 100 AS BIGINT))) AS INTEGER) AS week
  FROM fr LEFT JOIN b ON b.business_id = fr.business_id LEFT JOIN du ON du.user_id = fr.user_id
)
SELECT state, city, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS review_count, avg(stars) AS avg_stars
FROM mart WHERE date IS NOT NULL GROUP BY ALL
