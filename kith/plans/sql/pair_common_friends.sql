-- Common friends of the celebrity 1000003 and the first list owner above 1000213.
WITH req AS (
  SELECT 1000003::BIGINT AS a, min(user_id) AS b FROM friend_lists WHERE user_id > 1000213
), q AS (SELECT least(a, b) AS user_a, greatest(a, b) AS user_b FROM req WHERE b IS NOT NULL),
d AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), has AS (SELECT DISTINCT u FROM d), s AS (
  SELECT q.user_a, q.user_b, x.v FROM q JOIN d x ON x.u = q.user_a
  JOIN d y ON y.u = q.user_b AND y.v = x.v WHERE q.user_a <> q.user_b
)
SELECT q.user_a, q.user_b,
       coalesce((SELECT list_sort(list(v)) FROM s WHERE s.user_a = q.user_a AND s.user_b = q.user_b),
                []::BIGINT[]) AS common,
       (SELECT count(*) FROM s WHERE s.user_a = q.user_a AND s.user_b = q.user_b) AS n_common
FROM q WHERE q.user_a IN (SELECT u FROM has) OR q.user_b IN (SELECT u FROM has)
