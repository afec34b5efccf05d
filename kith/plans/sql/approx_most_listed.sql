-- Ids listed by at least 1% of all lists, with their exact share.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), n AS (SELECT count(*) AS r FROM friend_lists)
SELECT v AS user_id, count(*) / any_value(n.r) AS est_share
FROM e, n GROUP BY v HAVING count(*) / any_value(n.r) >= 0.01
