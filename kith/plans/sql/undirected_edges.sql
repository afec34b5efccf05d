-- Linked pairs in canonical order with the directions that exist.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), p AS (SELECT DISTINCT least(u, v) AS a, greatest(u, v) AS b FROM e)
SELECT a AS user_a, b AS user_b,
       EXISTS (SELECT 1 FROM e WHERE e.u = p.a AND e.v = p.b) AS a_lists_b,
       EXISTS (SELECT 1 FROM e WHERE e.u = p.b AND e.v = p.a) AS b_lists_a,
       (EXISTS (SELECT 1 FROM e WHERE e.u = p.a AND e.v = p.b)
        AND EXISTS (SELECT 1 FROM e WHERE e.u = p.b AND e.v = p.a)) AS reciprocal
FROM p
