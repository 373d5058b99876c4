-- The 20 distinct review lines with the smallest ids.
SELECT * FROM (SELECT DISTINCT * FROM reviews) ORDER BY review_id LIMIT 20
