-- Each review line's date text and day.
SELECT review_id, date, CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM reviews
