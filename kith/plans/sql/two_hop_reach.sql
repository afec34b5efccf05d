-- Distinct ids reached in one or two steps through a user's list.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), reach AS (
  SELECT u, v AS x FROM e WHERE v <> u
  UNION
  SELECT e1.u, e2.v FROM e e1 JOIN e e2 ON e2.u = e1.v WHERE e1.v <> e1.u AND e2.v <> e1.u
)
SELECT e.u AS user_id,
       (SELECT count(*) FROM e e3 WHERE e3.u = e.u AND e3.v <> e.u) AS one_hop,
       (SELECT count(*) FROM reach WHERE reach.u = e.u) AS two_hop
FROM (SELECT DISTINCT u FROM e) e
