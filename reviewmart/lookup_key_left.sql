-- Check-in lines with their business key or NULL.
SELECT c.business_id, c.date, k.business_key
FROM checkins c LEFT JOIN (SELECT DISTINCT business_id, CAST(CAST(CAST(('0x' || substring(md5(business_id), 1, 16)) AS UBIGINT) AS BIT) AS BIGINT) AS business_key FROM businesses) k
  ON k.business_id = c.business_id
