-- Distinct businesses per (state, city).
WITH b AS (SELECT DISTINCT * FROM businesses)
SELECT state, city, count(*) AS business_count FROM b GROUP BY state, city
