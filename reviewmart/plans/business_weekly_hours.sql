-- Days with parsed hours and weekly open minutes per business.
WITH b AS (SELECT DISTINCT * FROM businesses),
days AS (
  SELECT b.business_id, t.h
  FROM b, unnest([b.hours.Monday, b.hours.Tuesday, b.hours.Wednesday, b.hours.Thursday, b.hours.Friday,
                  b.hours.Saturday, b.hours.Sunday]) AS t(h)
  WHERE b.hours IS NOT NULL
),
m AS (
  SELECT business_id,
         CASE WHEN regexp_matches(h, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$') THEN
           (CAST(regexp_extract(h, '^([0-9]+):([0-9]+)-([0-9]+):([0-9]+)$', 3) AS INTEGER) * 60
            + CAST(regexp_extract(h, '^([0-9]+):([0-9]+)-([0-9]+):([0-9]+)$', 4) AS INTEGER))
           - (CAST(regexp_extract(h, '^([0-9]+):([0-9]+)-([0-9]+):([0-9]+)$', 1) AS INTEGER) * 60
              + CAST(regexp_extract(h, '^([0-9]+):([0-9]+)-([0-9]+):([0-9]+)$', 2) AS INTEGER))
         END AS raw_minutes
  FROM days
)
SELECT business_id, CAST(count(raw_minutes) AS INTEGER) AS open_days,
       CAST(coalesce(sum(CASE WHEN raw_minutes <= 0 THEN raw_minutes + 1440 ELSE raw_minutes END), 0) AS BIGINT) AS weekly_minutes
FROM m GROUP BY business_id
