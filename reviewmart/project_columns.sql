-- Business address fields under their location names.
SELECT business_id, address AS street_address, postal_code, city, state FROM businesses
