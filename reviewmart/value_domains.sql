-- Distinct opening-hours values per weekday with their lines.
SELECT 'Monday' AS "column", hours.Monday AS value, count(*) AS n FROM businesses GROUP BY 2
UNION ALL
SELECT 'Tuesday' AS "column", hours.Tuesday AS value, count(*) AS n FROM businesses GROUP BY 2
UNION ALL
SELECT 'Wednesday' AS "column", hours.Wednesday AS value, count(*) AS n FROM businesses GROUP BY 2
UNION ALL
SELECT 'Thursday' AS "column", hours.Thursday AS value, count(*) AS n FROM businesses GROUP BY 2
UNION ALL
SELECT 'Friday' AS "column", hours.Friday AS value, count(*) AS n FROM businesses GROUP BY 2
UNION ALL
SELECT 'Saturday' AS "column", hours.Saturday AS value, count(*) AS n FROM businesses GROUP BY 2
UNION ALL
SELECT 'Sunday' AS "column", hours.Sunday AS value, count(*) AS n FROM businesses GROUP BY 2
