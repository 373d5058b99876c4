-- One trimmed token per check-in visit.
SELECT business_id, trim(t.tok) AS visit FROM checkins, unnest(string_split(checkins.date, ',')) AS t(tok)
