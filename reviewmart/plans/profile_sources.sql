-- Every top-level column of each source table: type, line count, NULL count.
SELECT 'businesses' AS table_name, 'business_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(business_id) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(name) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'address' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(address) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'city' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(city) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(state) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'postal_code' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(postal_code) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'latitude' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count(latitude) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'longitude' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count(longitude) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'stars' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count(stars) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'review_count' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(review_count) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'is_open' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(is_open) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'attributes' AS column_name, 'struct<AcceptsInsurance:string,AgesAllowed:string,Alcohol:string,Ambience:string,BYOB:string,BYOBCorkage:string,BestNights:string,BikeParking:string,BusinessAcceptsBitcoin:string,BusinessAcceptsCreditCards:string,BusinessParking:string,ByAppointmentOnly:string,Caters:string,CoatCheck:string,Corkage:string,DietaryRestrictions:string,DogsAllowed:string,DriveThru:string,GoodForDancing:string,GoodForKids:string,GoodForMeal:string,HairSpecializesIn:string,HappyHour:string,HasTV:string,Music:string,NoiseLevel:string,Open24Hours:string,OutdoorSeating:string,RestaurantsAttire:string,RestaurantsCounterService:string,RestaurantsDelivery:string,RestaurantsGoodForGroups:string,RestaurantsPriceRange2:string,RestaurantsReservations:string,RestaurantsTableService:string,RestaurantsTakeOut:string,Smoking:string,WheelchairAccessible:string,WiFi:string>' AS data_type, count(*) AS row_count, count(*) - count(attributes) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'categories' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(categories) AS null_count FROM businesses
UNION ALL SELECT 'businesses' AS table_name, 'hours' AS column_name, 'struct<Monday:string,Tuesday:string,Wednesday:string,Thursday:string,Friday:string,Saturday:string,Sunday:string>' AS data_type, count(*) AS row_count, count(*) - count(hours) AS null_count FROM businesses
UNION ALL SELECT 'checkins' AS table_name, 'business_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(business_id) AS null_count FROM checkins
UNION ALL SELECT 'checkins' AS table_name, 'date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(date) AS null_count FROM checkins
UNION ALL SELECT 'users' AS table_name, 'user_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(user_id) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(name) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'review_count' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(review_count) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'member_since' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(member_since) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'useful' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(useful) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'funny' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(funny) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'cool' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(cool) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'elite' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(elite) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'friends' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(friends) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'fans' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(fans) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'average_stars' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count(average_stars) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_hot' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_hot) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_more' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_more) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_profile' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_profile) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_cute' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_cute) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_list' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_list) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_note' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_note) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_plain' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_plain) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_cool' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_cool) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_funny' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_funny) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_writer' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_writer) AS null_count FROM users
UNION ALL SELECT 'users' AS table_name, 'compliment_photos' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(compliment_photos) AS null_count FROM users
UNION ALL SELECT 'reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(review_id) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'user_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(user_id) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'business_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(business_id) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'stars' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) - count(stars) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'useful' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(useful) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'funny' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(funny) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'cool' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(cool) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'text' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(text) AS null_count FROM reviews
UNION ALL SELECT 'reviews' AS table_name, 'date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(date) AS null_count FROM reviews
UNION ALL SELECT 'tips' AS table_name, 'business_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(business_id) AS null_count FROM tips
UNION ALL SELECT 'tips' AS table_name, 'compliment_count' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(compliment_count) AS null_count FROM tips
UNION ALL SELECT 'tips' AS table_name, 'date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(date) AS null_count FROM tips
UNION ALL SELECT 'tips' AS table_name, 'text' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(text) AS null_count FROM tips
UNION ALL SELECT 'tips' AS table_name, 'user_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(user_id) AS null_count FROM tips
