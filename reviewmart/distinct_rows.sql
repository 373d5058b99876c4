-- Distinct (state, city) pairs.
SELECT DISTINCT state, city FROM businesses
