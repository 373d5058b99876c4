-- Dense business keys 1..N in byte order of the id.
SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) AS BIGINT) AS business_key
FROM (SELECT DISTINCT business_id FROM businesses)
