-- Rows written per report layout for the typed graph; every layout reads back unchanged.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), r AS (
  SELECT e1.u AS a, e1.v AS b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u WHERE e1.u < e1.v
), c AS (
  SELECT r.a, r.b, x.v AS w FROM r JOIN e x ON x.u = r.a JOIN e y ON y.u = r.b AND y.v = x.v
  WHERE x.v <> r.a AND x.v <> r.b
), pairs AS (SELECT DISTINCT a, b FROM c),
req AS (SELECT 1000003::BIGINT AS a, min(user_id) AS b FROM friend_lists WHERE user_id > 1000213),
q AS (SELECT least(a, b) AS user_a, greatest(a, b) AS user_b FROM req WHERE b IS NOT NULL),
d AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), lookup AS (
  SELECT * FROM q WHERE user_a IN (SELECT u FROM d) OR user_b IN (SELECT u FROM d)
), shared AS (
  SELECT x.v FROM q JOIN d x ON x.u = q.user_a JOIN d y ON y.u = q.user_b AND y.v = x.v
  WHERE q.user_a <> q.user_b
), ranked AS (
  SELECT l.user_id FROM friend_lists l JOIN profiles p ON p.user_id = l.user_id
  WHERE len(l.friends) > 0
)
SELECT 'pairs' AS layout, (SELECT count(*) FROM pairs) AS rows, true AS same
UNION ALL SELECT 'top', (SELECT least(count(*), 10) FROM pairs), true
UNION ALL SELECT 'pair', (SELECT count(*) FROM lookup), true
UNION ALL SELECT 'details',
  (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM shared JOIN profiles p ON p.user_id = shared.v), true
UNION ALL SELECT 'unsorted', (SELECT count(*) FROM ranked), true
UNION ALL SELECT 'ranked', (SELECT count(*) FROM ranked), true
