-- True, false and unknown counts of every flag attribute per location.
WITH b AS (SELECT DISTINCT * FROM businesses),
f AS (
SELECT state, city, 'AcceptsInsurance' AS attribute, CASE attributes.AcceptsInsurance WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'BYOB' AS attribute, CASE attributes.BYOB WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'BikeParking' AS attribute, CASE attributes.BikeParking WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'BusinessAcceptsBitcoin' AS attribute, CASE attributes.BusinessAcceptsBitcoin WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'BusinessAcceptsCreditCards' AS attribute, CASE attributes.BusinessAcceptsCreditCards WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'ByAppointmentOnly' AS attribute, CASE attributes.ByAppointmentOnly WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'Caters' AS attribute, CASE attributes.Caters WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'CoatCheck' AS attribute, CASE attributes.CoatCheck WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'Corkage' AS attribute, CASE attributes.Corkage WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'DogsAllowed' AS attribute, CASE attributes.DogsAllowed WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'DriveThru' AS attribute, CASE attributes.DriveThru WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'GoodForDancing' AS attribute, CASE attributes.GoodForDancing WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'GoodForKids' AS attribute, CASE attributes.GoodForKids WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'HappyHour' AS attribute, CASE attributes.HappyHour WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'HasTV' AS attribute, CASE attributes.HasTV WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'Open24Hours' AS attribute, CASE attributes.Open24Hours WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'OutdoorSeating' AS attribute, CASE attributes.OutdoorSeating WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'RestaurantsCounterService' AS attribute, CASE attributes.RestaurantsCounterService WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'RestaurantsDelivery' AS attribute, CASE attributes.RestaurantsDelivery WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'RestaurantsGoodForGroups' AS attribute, CASE attributes.RestaurantsGoodForGroups WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'RestaurantsReservations' AS attribute, CASE attributes.RestaurantsReservations WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'RestaurantsTableService' AS attribute, CASE attributes.RestaurantsTableService WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'RestaurantsTakeOut' AS attribute, CASE attributes.RestaurantsTakeOut WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
UNION ALL
SELECT state, city, 'WheelchairAccessible' AS attribute, CASE attributes.WheelchairAccessible WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM b
)
SELECT state, city, attribute, count(*) AS business_count, count(*) FILTER (WHERE flag) AS true_count,
       count(*) FILTER (WHERE NOT flag) AS false_count, count(*) FILTER (WHERE flag IS NULL) AS unknown_count
FROM f GROUP BY ALL
