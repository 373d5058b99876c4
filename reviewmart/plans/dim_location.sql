-- Location dimension: one row per distinct business with its address fields.
WITH b AS (SELECT DISTINCT * FROM businesses)
SELECT CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS location_key, business_id, address, postal_code, city, state FROM b
