-- Text length statistics per stars value.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT stars, count(*) AS review_count, count(text) AS text_count, avg(length(text)) AS avg_length,
       CAST(max(length(text)) AS BIGINT) AS max_length
FROM r GROUP BY stars
