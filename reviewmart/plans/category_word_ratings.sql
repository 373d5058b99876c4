-- Rated reviews that hold a word, per category of their business.
WITH r AS (SELECT DISTINCT * FROM reviews),
fr AS (
  SELECT review_id, business_id, user_id, stars, text,
         CASE WHEN regexp_matches(substring(ltrim(date, ' '), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(substring(ltrim(date, ' '), 1, 10), '%Y-%m-%d') IS NOT NULL
       THEN CAST(replace(substring(ltrim(date, ' '), 1, 10), '-', '') AS INTEGER) END AS date_key
  FROM r
  WHERE business_id IN (SELECT business_id FROM businesses) AND user_id IN (SELECT user_id FROM users)
),
cats AS (
  SELECT DISTINCT b.business_id, trim(t.tok) AS category
  FROM businesses b, unnest(string_split(b.categories, ',')) AS t(tok)
  WHERE trim(t.tok) <> ''
),
words AS (
  SELECT DISTINCT fr.review_id, fr.business_id, fr.stars, lower(t.word) AS word
  FROM fr, unnest(regexp_extract_all(fr.text, '\p{L}+')) AS t(word)
  WHERE fr.stars IS NOT NULL
)
SELECT cats.category, words.word, count(*) AS review_count, avg(words.stars) AS avg_stars
FROM words JOIN cats ON cats.business_id = words.business_id
GROUP BY cats.category, words.word
