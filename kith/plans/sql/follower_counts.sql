-- For each listed id: distinct other users listing it, and how many it lists back.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
)
SELECT e.v AS user_id, count(*) AS listed_by,
       count(b.u) AS listed_back
FROM e LEFT JOIN e b ON b.u = e.v AND b.v = e.u
GROUP BY e.v
