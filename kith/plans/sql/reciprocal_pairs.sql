-- Pairs of distinct users who list each other.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
)
SELECT e1.u AS user_a, e1.v AS user_b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u
WHERE e1.u < e1.v
