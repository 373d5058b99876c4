-- Ten best reviews for each search, every review scored directly.
WITH r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT review_id, business_id, user_id, stars, text,
         CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') IS NOT NULL
       THEN CAST(replace(substring(ltrim(date, ' '), 1, 10), '-', '') AS INTEGER) END AS date_key
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
searches(search) AS (VALUES ('rude waiter'), ('Jalapeño pizza'), ('late night cocktail'), ('ラーメン')),
asked AS (SELECT DISTINCT search, lower(t.word) AS word FROM searches, unnest(regexp_extract_all(search, '\p{L}+')) AS t(word)),
texts AS (SELECT review_id, list_transform(regexp_extract_all(text, '\p{L}+'), lambda x: lower(x)) AS words FROM fr WHERE text IS NOT NULL),
total AS (SELECT count(*) AS n, avg(len(words)) AS mean_length FROM texts),
held AS (
  SELECT review_id, any_value(len(words)) AS length, t.word, count(*) AS times FROM texts, unnest(words) AS t(word)
  WHERE t.word IN (SELECT word FROM asked) GROUP BY review_id, t.word
),
holders AS (SELECT word, count(*) AS n FROM held GROUP BY word),
scores AS (
  SELECT asked.search, held.review_id,
         sum(ln(1 + (total.n - holders.n + 0.5) / (holders.n + 0.5)) * times * 2.2
             / (times + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
  FROM held JOIN asked ON asked.word = held.word JOIN holders ON holders.word = held.word, total
  GROUP BY asked.search, held.review_id
),
ranked AS (SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, review_id) AS INTEGER) AS rank,
                  review_id, score FROM scores)
SELECT * FROM ranked WHERE rank <= 10
