-- Distinct business ids referred to by reviews, check-ins and tips.
SELECT business_id FROM reviews UNION SELECT business_id FROM checkins UNION SELECT business_id FROM tips
