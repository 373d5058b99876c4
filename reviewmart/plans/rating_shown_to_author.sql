-- For each dated review, the other rated reviews of its business that had arrived before it was written.
WITH r AS (
  SELECT DISTINCT review_id, business_id, stars,
         CASE WHEN regexp_matches(trim(date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S') END AS written_at
  FROM reviews
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
shown AS (
  SELECT review_id, business_id, stars, min(arrived_at) AS shown_at
  FROM r JOIN review_feed USING (review_id) WHERE stars IS NOT NULL GROUP BY ALL
)
SELECT r.review_id, r.business_id, r.stars, count(s.review_id) AS shown_count, avg(s.stars) AS shown_stars
FROM r LEFT JOIN shown s ON s.business_id = r.business_id AND s.shown_at < r.written_at AND s.review_id <> r.review_id
WHERE r.written_at IS NOT NULL
GROUP BY r.review_id, r.business_id, r.stars
