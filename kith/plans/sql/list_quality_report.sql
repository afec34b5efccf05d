-- Per list row: length, distinct ids, self-loop, repeats, and defective entries.
WITH d AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL
), flags AS (
  SELECT d.u,
         count(*) FILTER (WHERE d.v NOT IN (SELECT user_id FROM profiles)) AS no_profile,
         count(*) FILTER (WHERE d.v <> d.u AND d.v NOT IN (SELECT user_id FROM friend_lists)) AS no_list,
         count(*) FILTER (WHERE d.v <> d.u AND NOT EXISTS (
             SELECT 1 FROM d b WHERE b.u = d.v AND b.v = d.u)) AS one_way
  FROM d GROUP BY d.u
)
SELECT l.user_id,
       CAST(coalesce(len(l.friends), 0) AS INT) AS entries,
       CAST(coalesce(len(list_distinct(l.friends)), 0) AS INT) AS distinct_entries,
       coalesce(list_contains(l.friends, l.user_id), false) AS self_loop,
       CAST(coalesce(len(l.friends), 0) - coalesce(len(list_distinct(l.friends)), 0) AS INT) AS repeated,
       CAST(coalesce(f.no_profile, 0) AS INT) AS no_profile,
       CAST(coalesce(f.no_list, 0) AS INT) AS no_list,
       CAST(coalesce(f.one_way, 0) AS INT) AS one_way,
       l.friends IS NULL AS null_list
FROM friend_lists l LEFT JOIN flags f ON f.u = l.user_id
