-- Users per out-degree (all list rows) and per in-degree (all listed ids).
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), outd AS (
  SELECT l.user_id, count(e.v) AS d FROM friend_lists l LEFT JOIN e ON e.u = l.user_id
  GROUP BY l.user_id
), ind AS (SELECT v, count(*) AS d FROM e GROUP BY v)
SELECT 'out' AS kind, d AS degree, count(*) AS users FROM outd GROUP BY d
UNION ALL
SELECT 'in', d, count(*) FROM ind GROUP BY d
