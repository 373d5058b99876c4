-- Each user line's reactions.
SELECT user_id, cool + funny + useful AS reactions FROM users
