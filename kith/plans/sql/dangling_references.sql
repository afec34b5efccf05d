-- Listed ids with neither a list row nor a profile.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL
)
SELECT v AS user_id, count(*) AS listed_by FROM e
WHERE v NOT IN (SELECT user_id FROM friend_lists) AND v NOT IN (SELECT user_id FROM profiles)
GROUP BY v
