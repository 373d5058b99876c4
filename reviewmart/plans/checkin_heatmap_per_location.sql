-- Check-in visits and visited businesses per location, ISO weekday and hour.
WITH c AS (SELECT DISTINCT * FROM checkins),
visits AS (
  SELECT CASE WHEN c.business_id IN (SELECT business_id FROM businesses) THEN c.business_id END AS business_id, t.tok
  FROM c, unnest(string_split(c.date, ',')) AS t(tok)
),
b AS (SELECT DISTINCT * FROM businesses),
ev AS (SELECT business_id,
              CASE WHEN regexp_matches(trim(tok), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                   THEN try_strptime(trim(tok), '%Y-%m-%d %H:%M:%S') END AS t
       FROM visits)
SELECT b.state, b.city, CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       count(*) AS visit_count, count(DISTINCT ev.business_id) AS business_count
FROM ev JOIN b ON b.business_id = ev.business_id
WHERE t IS NOT NULL
GROUP BY ALL
