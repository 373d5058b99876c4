-- Business id to hashed business key.
SELECT DISTINCT business_id, CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key FROM businesses
