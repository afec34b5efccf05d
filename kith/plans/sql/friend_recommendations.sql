-- Per user, the five best unlisted profiled ids by number of friends listing them.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), s AS (
  SELECT e1.u AS user_id, e2.v AS candidate, count(DISTINCT e1.v) AS score
  FROM e e1 JOIN e e2 ON e2.u = e1.v
  WHERE e1.v <> e1.u AND e1.v <> e2.v AND e2.v <> e1.u
    AND e2.v IN (SELECT user_id FROM profiles)
    AND NOT EXISTS (SELECT 1 FROM e x WHERE x.u = e1.u AND x.v = e2.v)
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate) AS rk FROM s
)
SELECT user_id, CAST(rk AS INT) AS rank, candidate, score FROM r WHERE rk <= 5
