-- Reviews and summed stars per staged review day.
WITH d AS (SELECT CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$') THEN CAST(try_strptime(substring(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS review_date, stars FROM (SELECT DISTINCT * FROM reviews))
SELECT review_date, count(*) AS review_count, coalesce(sum(stars), 0.0) AS stars_sum FROM d
WHERE review_date IS NOT NULL GROUP BY review_date
