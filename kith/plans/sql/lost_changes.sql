-- Changes that repeat the state their entry already had.
WITH log AS (
  SELECT DISTINCT change_id, user_id, friend_id, action, changed_at FROM friend_changes
  WHERE changed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
), before AS (
  SELECT *, lag(action) OVER w AS prev_action, lag(changed_at) OVER w AS prev_at
  FROM log WINDOW w AS (PARTITION BY user_id, friend_id ORDER BY changed_at, change_id)
), entries AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM friend_lists)
SELECT b.change_id, b.user_id, b.friend_id, b.action, b.changed_at,
       coalesce(b.prev_at, TIMESTAMPTZ '2026-03-01 00:00:00+00') AS gap_start
FROM before b LEFT JOIN entries e ON e.user_id = b.user_id AND e.friend_id = b.friend_id
WHERE b.action = coalesce(b.prev_action, CASE WHEN e.user_id IS NULL THEN 'remove' ELSE 'add' END)
