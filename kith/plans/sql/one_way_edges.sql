-- Links not listed back, and whether the friend owns a list row.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
)
SELECT e.u AS user_id, e.v AS friend_id,
       e.v IN (SELECT user_id FROM friend_lists) AS friend_has_row
FROM e WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.u = e.v AND b.v = e.u)
