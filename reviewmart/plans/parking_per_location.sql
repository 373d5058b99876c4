-- Businesses with at least one true parking entry per (state, city).
WITH b AS (SELECT DISTINCT * FROM businesses)
SELECT state, city,
       count(*) FILTER (WHERE ltrim(attributes.BusinessParking) LIKE '{%'
                        AND regexp_matches(attributes.BusinessParking, ':\s*True\b')) AS parking_count
FROM b GROUP BY state, city
