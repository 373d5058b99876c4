-- Declared review counts and mean stars against those of the delivered reviews.
WITH r AS (SELECT DISTINCT review_id, business_id, user_id, stars FROM reviews),
b AS (SELECT business_id AS id, count(DISTINCT review_id) AS n, avg(stars) AS s FROM r GROUP BY business_id),
u AS (SELECT user_id AS id, count(DISTINCT review_id) AS n, avg(stars) AS s FROM r GROUP BY user_id)
SELECT 'business' AS entity, id, review_count AS declared_count, stars AS declared_stars,
       coalesce(n, 0) AS actual_count, s AS actual_stars
FROM (SELECT DISTINCT business_id AS id, review_count, stars FROM businesses) LEFT JOIN b USING (id)
UNION ALL
SELECT 'user', id, review_count, average_stars, coalesce(n, 0), s
FROM (SELECT DISTINCT user_id AS id, review_count, average_stars FROM users) LEFT JOIN u USING (id)
