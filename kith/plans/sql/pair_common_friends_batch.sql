-- Every logged pair lookup answered with the pair's common friends.
WITH d AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), has AS (SELECT DISTINCT u FROM d),
q AS (SELECT request_id, least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b
      FROM pair_requests),
s AS (
  SELECT q.request_id, x.v FROM q JOIN d x ON x.u = q.user_a
  JOIN d y ON y.u = q.user_b AND y.v = x.v WHERE q.user_a <> q.user_b
), agg AS (SELECT request_id, list_sort(list(v)) AS common, count(*) AS n FROM s GROUP BY request_id)
SELECT q.request_id, q.user_a, q.user_b, coalesce(agg.common, []::BIGINT[]) AS common,
       coalesce(agg.n, 0) AS n_common
FROM q LEFT JOIN agg ON agg.request_id = q.request_id
WHERE q.user_a IN (SELECT u FROM has) OR q.user_b IN (SELECT u FROM has)
