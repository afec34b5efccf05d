-- Per user with a profile and list: profiled friends and those in the same city.
WITH d AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f <> user_id
), users AS (
  SELECT l.user_id, lower(trim(p.city)) AS c FROM friend_lists l
  JOIN profiles p ON p.user_id = l.user_id WHERE len(l.friends) > 0
)
SELECT users.user_id,
       count(fp.user_id) AS friends_with_profile,
       count(*) FILTER (WHERE users.c IS NOT NULL AND lower(trim(fp.city)) = users.c) AS same_city,
       CASE WHEN count(fp.user_id) > 0 THEN
         count(*) FILTER (WHERE users.c IS NOT NULL AND lower(trim(fp.city)) = users.c)
         / count(fp.user_id) END AS share
FROM users LEFT JOIN d ON d.u = users.user_id LEFT JOIN profiles fp ON fp.user_id = d.v
GROUP BY users.user_id
