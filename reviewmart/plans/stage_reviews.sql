-- Staged reviews with a typed date.
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$') THEN CAST(try_strptime(substring(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date
FROM (SELECT DISTINCT * FROM reviews)
