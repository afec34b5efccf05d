-- The ten top pairs with both users' and their common friends' names and cities.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), r AS (
  SELECT e1.u AS a, e1.v AS b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u WHERE e1.u < e1.v
), c AS (
  SELECT r.a, r.b, x.v AS w FROM r JOIN e x ON x.u = r.a JOIN e y ON y.u = r.b AND y.v = x.v
  WHERE x.v <> r.a AND x.v <> r.b
), p AS (SELECT a, b, count(*) AS n FROM c GROUP BY a, b),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, a, b) AS INT) AS rank, a, b, n
  FROM p ORDER BY n DESC, a, b LIMIT 10
), det AS (
  SELECT top.a, top.b,
         list({'user_id': pr.user_id, 'first_name': pr.first_name, 'city': pr.city} ORDER BY pr.user_id) AS d
  FROM top JOIN c ON c.a = top.a AND c.b = top.b JOIN profiles pr ON pr.user_id = c.w
  GROUP BY top.a, top.b
)
SELECT top.rank, top.a AS user_a, top.b AS user_b, top.n AS n_common,
       pa.first_name AS name_a, pa.city AS city_a, pb.first_name AS name_b, pb.city AS city_b,
       coalesce(det.d, []) AS details
FROM top LEFT JOIN det ON det.a = top.a AND det.b = top.b
LEFT JOIN profiles pa ON pa.user_id = top.a LEFT JOIN profiles pb ON pb.user_id = top.b
