-- Per user, the reciprocal friend sharing most friends; ties by smaller id.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), r AS (
  SELECT e1.u AS a, e1.v AS b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u
  WHERE e1.u < e1.v
), c AS (
  SELECT r.a, r.b, x.v AS w
  FROM r JOIN e x ON x.u = r.a JOIN e y ON y.u = r.b AND y.v = x.v
  WHERE x.v <> r.a AND x.v <> r.b
), p AS (SELECT a, b, count(*) AS n FROM c GROUP BY a, b),
ends AS (SELECT a AS user_id, b AS partner, n FROM p UNION ALL SELECT b, a, n FROM p)
SELECT user_id, arg_max(partner, (n, -partner)) AS partner, max(n) AS n_common
FROM ends GROUP BY user_id
