-- One row per user and elite year with the user's statistics.
WITH u AS (SELECT DISTINCT * FROM users),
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
)
SELECT e.user_id, e.year, du.user_key, du.review_count, du.follower_count, du.average_stars, du.friend_count,
       du.compliment_count, du.reaction_count
FROM (SELECT DISTINCT user_id, year FROM elite WHERE year IS NOT NULL) e JOIN du ON du.user_id = e.user_id
