-- Per reciprocal pair: shared ids, union size and their ratio, without the pair.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), r AS (
  SELECT e1.u AS a, e1.v AS b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u
  WHERE e1.u < e1.v
), side AS (
  SELECT r.a, r.b, x.v FROM r JOIN e x ON x.u = r.a WHERE x.v <> r.b
  UNION ALL
  SELECT r.a, r.b, y.v FROM r JOIN e y ON y.u = r.b WHERE y.v <> r.a
), agg AS (
  SELECT a, b, count(*) - count(DISTINCT v) AS shared, count(DISTINCT v) AS union_size
  FROM side GROUP BY a, b
)
SELECT a AS user_a, b AS user_b, shared, union_size, shared / union_size AS jaccard
FROM agg WHERE union_size > 0
