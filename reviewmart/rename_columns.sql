-- Users with renamed member fields.
SELECT user_id, name AS first_name, review_count, member_since AS created, useful, funny, cool, elite, friends,
       fans AS follower_count, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
FROM users
