-- Compliment counters with NULL read as 0.
SELECT user_id, coalesce(compliment_hot, 0) AS compliment_hot, coalesce(compliment_more, 0) AS compliment_more, coalesce(compliment_profile, 0) AS compliment_profile, coalesce(compliment_cute, 0) AS compliment_cute, coalesce(compliment_list, 0) AS compliment_list, coalesce(compliment_note, 0) AS compliment_note, coalesce(compliment_plain, 0) AS compliment_plain, coalesce(compliment_cool, 0) AS compliment_cool, coalesce(compliment_funny, 0) AS compliment_funny, coalesce(compliment_writer, 0) AS compliment_writer, coalesce(compliment_photos, 0) AS compliment_photos FROM users
