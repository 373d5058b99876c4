-- Raw and cleaned credit-card flag.
SELECT business_id, attributes.BusinessAcceptsCreditCards AS raw,
       CASE attributes.BusinessAcceptsCreditCards WHEN 'True' THEN true WHEN 'False' THEN false END AS accepts_credit_cards
FROM businesses
