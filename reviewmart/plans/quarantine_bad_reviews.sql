-- Failing reviews with the first rule they break.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT review_id,
       CASE WHEN (CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date'
            WHEN stars IS NULL OR stars < 1 OR stars > 5 THEN 'bad_stars'
            WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown_business'
            WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user' END AS reason
FROM r
WHERE reason IS NOT NULL
