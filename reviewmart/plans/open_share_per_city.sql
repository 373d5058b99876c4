-- Open businesses and their share per (state, city).
WITH b AS (SELECT DISTINCT * FROM businesses)
SELECT state, city, count(*) AS business_count, count(*) FILTER (WHERE is_open = 1) AS open_count,
       CAST(count(*) FILTER (WHERE is_open = 1) AS DOUBLE) / count(*) AS open_share
FROM b GROUP BY state, city
