-- Shared-friend count of every mutual pair, zero included (exact).
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), r AS (
  SELECT e1.u AS a, e1.v AS b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u WHERE e1.u < e1.v
), c AS (
  SELECT r.a, r.b, count(*) AS n FROM r JOIN e x ON x.u = r.a JOIN e y ON y.u = r.b AND y.v = x.v
  WHERE x.v <> r.a AND x.v <> r.b GROUP BY r.a, r.b
)
SELECT r.a AS user_a, r.b AS user_b, CAST(coalesce(c.n, 0) AS DOUBLE) AS est_common
FROM r LEFT JOIN c ON c.a = r.a AND c.b = r.b
