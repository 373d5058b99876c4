-- Lines, distinct lines and repeats per source table.
SELECT 'businesses' AS table_name, (SELECT count(*) FROM businesses) AS line_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM businesses)) AS distinct_line_count, (SELECT count(*) FROM businesses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM businesses)) AS repeated_lines
UNION ALL
SELECT 'checkins' AS table_name, (SELECT count(*) FROM checkins) AS line_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM checkins)) AS distinct_line_count, (SELECT count(*) FROM checkins) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkins)) AS repeated_lines
UNION ALL
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS line_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_line_count, (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS repeated_lines
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS line_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS distinct_line_count, (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS repeated_lines
UNION ALL
SELECT 'tips' AS table_name, (SELECT count(*) FROM tips) AS line_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM tips)) AS distinct_line_count, (SELECT count(*) FROM tips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tips)) AS repeated_lines
