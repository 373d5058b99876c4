-- Each member's friends, by either one's list, and the pairs of these who are friends.
WITH listed AS (
  SELECT DISTINCT u.user_id AS a, trim(t.tok) AS b
  FROM users u, unnest(string_split(u.friends, ',')) AS t(tok)
  WHERE trim(t.tok) <> u.user_id AND trim(t.tok) IN (SELECT user_id FROM users)
),
f AS (SELECT a, b FROM listed UNION SELECT b, a FROM listed),
friends AS (SELECT a, count(*) AS n FROM f GROUP BY a),
triangles AS (
  SELECT x.a, count(*) AS n FROM f x JOIN f y ON y.a = x.a AND x.b < y.b JOIN f z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT u.user_id, coalesce(friends.n, 0) AS friend_count, coalesce(triangles.n, 0) AS triangle_count,
       CASE WHEN friends.n > 1 THEN coalesce(triangles.n, 0) / (friends.n * (friends.n - 1) / 2) END AS closed_share
FROM (SELECT DISTINCT user_id FROM users) u
LEFT JOIN friends ON friends.a = u.user_id
LEFT JOIN triangles ON triangles.a = u.user_id
