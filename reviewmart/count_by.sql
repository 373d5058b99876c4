-- Review lines per business id.
SELECT business_id, count(*) AS review_lines FROM reviews GROUP BY business_id
