-- Review lines without their text.
SELECT review_id, user_id, business_id, stars, useful, funny, cool, date FROM reviews
