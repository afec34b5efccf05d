-- Every logged pair lookup answered with names and cities of common friends.
WITH d AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), q AS (SELECT request_id, least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b
      FROM pair_requests),
s AS (
  SELECT q.request_id, q.user_a, q.user_b, x.v FROM q JOIN d x ON x.u = q.user_a
  JOIN d y ON y.u = q.user_b AND y.v = x.v WHERE q.user_a <> q.user_b
)
SELECT s.request_id, s.user_a, s.user_b,
       list({'user_id': p.user_id, 'first_name': p.first_name, 'city': p.city} ORDER BY p.user_id) AS details
FROM s JOIN profiles p ON p.user_id = s.v GROUP BY s.request_id, s.user_a, s.user_b
