-- Raw and cleaned WiFi value.
SELECT business_id, attributes.WiFi AS raw,
       CASE WHEN regexp_replace(attributes.WiFi, '^u?''(.*)''$', '\1') IN ('None', 'no') THEN NULL
            ELSE regexp_replace(attributes.WiFi, '^u?''(.*)''$', '\1') END AS wifi
FROM businesses
