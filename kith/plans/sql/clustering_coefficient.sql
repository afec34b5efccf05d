-- Local clustering coefficient in the reciprocal graph.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), g AS (
  SELECT e1.u, e1.v FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u
), deg AS (SELECT u, count(*) AS degree FROM g GROUP BY u),
tri AS (
  SELECT g1.u, count(*) / 2 AS t FROM g g1 JOIN g g2 ON g2.u = g1.u
  JOIN g g3 ON g3.u = g1.v AND g3.v = g2.v WHERE g1.v <> g2.v GROUP BY g1.u
)
SELECT deg.u AS user_id, deg.degree,
       CASE WHEN deg.degree >= 2 THEN 2.0 * coalesce(tri.t, 0) / (deg.degree * (deg.degree - 1)) END
         AS coefficient
FROM deg LEFT JOIN tri ON tri.u = deg.u
