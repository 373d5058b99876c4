-- Distinct raw values of every attribute with their business counts.
WITH b AS (SELECT DISTINCT * FROM businesses),
v AS (
SELECT 'AcceptsInsurance' AS attribute, b.attributes.AcceptsInsurance AS value FROM b
UNION ALL
SELECT 'AgesAllowed' AS attribute, b.attributes.AgesAllowed AS value FROM b
UNION ALL
SELECT 'Alcohol' AS attribute, b.attributes.Alcohol AS value FROM b
UNION ALL
SELECT 'Ambience' AS attribute, b.attributes.Ambience AS value FROM b
UNION ALL
SELECT 'BYOB' AS attribute, b.attributes.BYOB AS value FROM b
UNION ALL
SELECT 'BYOBCorkage' AS attribute, b.attributes.BYOBCorkage AS value FROM b
UNION ALL
SELECT 'BestNights' AS attribute, b.attributes.BestNights AS value FROM b
UNION ALL
SELECT 'BikeParking' AS attribute, b.attributes.BikeParking AS value FROM b
UNION ALL
SELECT 'BusinessAcceptsBitcoin' AS attribute, b.attributes.BusinessAcceptsBitcoin AS value FROM b
UNION ALL
SELECT 'BusinessAcceptsCreditCards' AS attribute, b.attributes.BusinessAcceptsCreditCards AS value FROM b
UNION ALL
SELECT 'BusinessParking' AS attribute, b.attributes.BusinessParking AS value FROM b
UNION ALL
SELECT 'ByAppointmentOnly' AS attribute, b.attributes.ByAppointmentOnly AS value FROM b
UNION ALL
SELECT 'Caters' AS attribute, b.attributes.Caters AS value FROM b
UNION ALL
SELECT 'CoatCheck' AS attribute, b.attributes.CoatCheck AS value FROM b
UNION ALL
SELECT 'Corkage' AS attribute, b.attributes.Corkage AS value FROM b
UNION ALL
SELECT 'DietaryRestrictions' AS attribute, b.attributes.DietaryRestrictions AS value FROM b
UNION ALL
SELECT 'DogsAllowed' AS attribute, b.attributes.DogsAllowed AS value FROM b
UNION ALL
SELECT 'DriveThru' AS attribute, b.attributes.DriveThru AS value FROM b
UNION ALL
SELECT 'GoodForDancing' AS attribute, b.attributes.GoodForDancing AS value FROM b
UNION ALL
SELECT 'GoodForKids' AS attribute, b.attributes.GoodForKids AS value FROM b
UNION ALL
SELECT 'GoodForMeal' AS attribute, b.attributes.GoodForMeal AS value FROM b
UNION ALL
SELECT 'HairSpecializesIn' AS attribute, b.attributes.HairSpecializesIn AS value FROM b
UNION ALL
SELECT 'HappyHour' AS attribute, b.attributes.HappyHour AS value FROM b
UNION ALL
SELECT 'HasTV' AS attribute, b.attributes.HasTV AS value FROM b
UNION ALL
SELECT 'Music' AS attribute, b.attributes.Music AS value FROM b
UNION ALL
SELECT 'NoiseLevel' AS attribute, b.attributes.NoiseLevel AS value FROM b
UNION ALL
SELECT 'Open24Hours' AS attribute, b.attributes.Open24Hours AS value FROM b
UNION ALL
SELECT 'OutdoorSeating' AS attribute, b.attributes.OutdoorSeating AS value FROM b
UNION ALL
SELECT 'RestaurantsAttire' AS attribute, b.attributes.RestaurantsAttire AS value FROM b
UNION ALL
SELECT 'RestaurantsCounterService' AS attribute, b.attributes.RestaurantsCounterService AS value FROM b
UNION ALL
SELECT 'RestaurantsDelivery' AS attribute, b.attributes.RestaurantsDelivery AS value FROM b
UNION ALL
SELECT 'RestaurantsGoodForGroups' AS attribute, b.attributes.RestaurantsGoodForGroups AS value FROM b
UNION ALL
SELECT 'RestaurantsPriceRange2' AS attribute, b.attributes.RestaurantsPriceRange2 AS value FROM b
UNION ALL
SELECT 'RestaurantsReservations' AS attribute, b.attributes.RestaurantsReservations AS value FROM b
UNION ALL
SELECT 'RestaurantsTableService' AS attribute, b.attributes.RestaurantsTableService AS value FROM b
UNION ALL
SELECT 'RestaurantsTakeOut' AS attribute, b.attributes.RestaurantsTakeOut AS value FROM b
UNION ALL
SELECT 'Smoking' AS attribute, b.attributes.Smoking AS value FROM b
UNION ALL
SELECT 'WheelchairAccessible' AS attribute, b.attributes.WheelchairAccessible AS value FROM b
UNION ALL
SELECT 'WiFi' AS attribute, b.attributes.WiFi AS value FROM b
)
SELECT attribute, value, count(*) AS business_count FROM v GROUP BY attribute, value
