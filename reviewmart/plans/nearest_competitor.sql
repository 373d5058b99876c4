-- Every pair of open businesses with a common category, and each one's nearest.
WITH cats AS (
  SELECT DISTINCT b.business_id, trim(t.tok) AS category
  FROM businesses b, unnest(string_split(b.categories, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
),
b AS (
  SELECT DISTINCT business_id, radians(latitude) AS lat, radians(longitude) AS lon FROM businesses
  WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT DISTINCT a.business_id, c.business_id AS competitor_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((c.lat - a.lat) / 2), 2) + cos(a.lat) * cos(c.lat) * pow(sin((c.lon - a.lon) / 2), 2)))) AS distance_km
  FROM b a JOIN cats ac ON ac.business_id = a.business_id
  JOIN cats cc ON cc.category = ac.category AND cc.business_id <> a.business_id
  JOIN b c ON c.business_id = cc.business_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(distance_km, 9), competitor_id) AS place FROM pairs)
SELECT b.business_id, ranked.competitor_id, ranked.distance_km
FROM b LEFT JOIN ranked ON ranked.business_id = b.business_id AND ranked.place = 1
