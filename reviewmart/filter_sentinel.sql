-- Trimmed friend tokens other than None and the empty token.
SELECT user_id, trim(t.tok) AS friend_id FROM users, unnest(string_split(users.friends, ',')) AS t(tok)
WHERE trim(t.tok) NOT IN ('None', '')
