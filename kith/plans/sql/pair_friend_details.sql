-- Names and cities of the common friends of the default celebrity pair.
WITH req AS (
  SELECT 1000003::BIGINT AS a, min(user_id) AS b FROM friend_lists WHERE user_id > 1000213
), q AS (SELECT least(a, b) AS user_a, greatest(a, b) AS user_b FROM req WHERE b IS NOT NULL),
d AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), s AS (
  SELECT q.user_a, q.user_b, x.v FROM q JOIN d x ON x.u = q.user_a
  JOIN d y ON y.u = q.user_b AND y.v = x.v WHERE q.user_a <> q.user_b
)
SELECT s.user_a, s.user_b,
       list({'user_id': p.user_id, 'first_name': p.first_name, 'city': p.city} ORDER BY p.user_id) AS details
FROM s JOIN profiles p ON p.user_id = s.v GROUP BY s.user_a, s.user_b
