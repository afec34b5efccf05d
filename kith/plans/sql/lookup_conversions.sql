-- Lookups of unlinked users and the first link that one of them made afterwards.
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
), linked AS (
  SELECT r.request_id, p.user_id, p.valid_from, p.valid_from <= r.requested_at AS before,
         p.valid_from <= r.requested_at AND coalesce(p.valid_to > r.requested_at, true) AS standing
  FROM pair_requests r JOIN periods p
    ON (p.user_id = r.user_a AND p.friend_id = r.user_b) OR (p.user_id = r.user_b AND p.friend_id = r.user_a)
), first_link AS (
  SELECT * FROM linked WHERE NOT before
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY valid_from, user_id) = 1
)
SELECT r.request_id, r.user_a, r.user_b, r.requested_at, f.valid_from AS added_at, f.user_id AS added_by
FROM pair_requests r LEFT JOIN first_link f USING (request_id)
WHERE r.user_a <> r.user_b AND r.request_id NOT IN (SELECT request_id FROM linked WHERE standing)
