-- Final review table after both batches: distinct known reviews.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT review_id, business_id, user_id, stars, CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END AS review_date FROM r
WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
