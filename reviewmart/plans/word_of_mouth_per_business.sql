-- Dated reviews per business, and those after a friend of the author had reviewed it.
WITH r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT review_id, business_id, user_id, stars, text,
         CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') IS NOT NULL
       THEN CAST(replace(substring(ltrim(date, ' '), 1, 10), '-', '') AS INTEGER) END AS date_key
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
friends AS (
  SELECT DISTINCT u.user_id, trim(t.tok) AS friend_id
  FROM users u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> '' AND trim(t.tok) <> 'None'
)
SELECT a.business_id, count(*) AS review_count,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM friends f JOIN fr b ON b.user_id = f.friend_id
         WHERE f.user_id = a.user_id AND f.friend_id <> a.user_id AND b.business_id = a.business_id
           AND b.date_key < a.date_key)) AS after_friend_count
FROM fr a WHERE a.date_key IS NOT NULL
GROUP BY a.business_id
