-- Staged users: typed sign-up date, no packed lists.
WITH u AS (SELECT DISTINCT * FROM users)
SELECT user_id, name, review_count, CASE WHEN regexp_matches(trim(member_since), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$') THEN CAST(try_strptime(substring(trim(member_since), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(member_since), '^[0-9]{4}$') THEN CAST(try_strptime(trim(member_since) || '-01-01', '%Y-%m-%d') AS DATE) END AS member_since, useful, funny, cool, fans, average_stars,
       compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
FROM u
