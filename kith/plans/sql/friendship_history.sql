-- A row for each unbroken period in which a user listed a friend.
WITH entries AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM friend_lists),
events AS (
  SELECT user_id, friend_id, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS happened, NULL::BIGINT AS change_id, 'add' AS action
  FROM entries WHERE friend_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT user_id, friend_id, changed_at, change_id, action
  FROM friend_changes WHERE changed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
), last_at AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY user_id, friend_id, happened ORDER BY change_id DESC NULLS LAST) = 1
), starts AS (
  SELECT *, lag(action) OVER w AS was FROM last_at WINDOW w AS (PARTITION BY user_id, friend_id ORDER BY happened)
), periods AS (
  SELECT s.user_id, s.friend_id, s.happened AS valid_from,
         (SELECT min(e.happened) FROM last_at e WHERE e.user_id = s.user_id AND e.friend_id = s.friend_id
          AND e.happened > s.happened AND e.action = 'remove') AS valid_to
  FROM starts s WHERE s.action = 'add' AND coalesce(s.was, 'remove') = 'remove'
)
SELECT user_id, friend_id, valid_from, valid_to FROM periods
