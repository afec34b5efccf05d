-- Each user's list after merging the counted changes.
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, friend_id
                                 ORDER BY changed_at DESC, change_id DESC) AS rk
    FROM friend_changes WHERE changed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE rk = 1
), base AS (SELECT user_id, coalesce(friends, []::BIGINT[]) AS friends FROM friend_lists),
ent AS (SELECT user_id, generate_subscripts(friends, 1) AS pos, unnest(friends) AS f FROM base),
kept AS (
  SELECT e.user_id, list(e.f ORDER BY e.pos) AS l FROM ent e
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_id = e.user_id AND w.friend_id = e.f
                    AND w.action = 'remove')
  GROUP BY e.user_id
), added AS (
  SELECT w.user_id, list(w.friend_id ORDER BY w.changed_at, w.change_id) AS l FROM w
  WHERE w.action = 'add'
    AND NOT EXISTS (SELECT 1 FROM ent e WHERE e.user_id = w.user_id AND e.f = w.friend_id)
  GROUP BY w.user_id
), owners AS (SELECT user_id FROM friend_lists UNION SELECT user_id FROM w),
merged AS (
  SELECT o.user_id, coalesce(k.l, []::BIGINT[]) || coalesce(a.l, []::BIGINT[]) AS friends
  FROM owners o LEFT JOIN kept k ON k.user_id = o.user_id LEFT JOIN added a ON a.user_id = o.user_id
)
SELECT * FROM merged
