-- Each pair lookup over the two lists as they stood at request time.
WITH asked AS (
  SELECT request_id, requested_at, user_a AS user_id FROM pair_requests
  UNION SELECT request_id, requested_at, user_b FROM pair_requests
), w AS (
  SELECT * FROM (
    SELECT a.request_id, c.*, row_number() OVER (PARTITION BY a.request_id, c.user_id, c.friend_id
                                                 ORDER BY c.changed_at DESC, c.change_id DESC) AS rk
    FROM asked a JOIN friend_changes c ON c.user_id = a.user_id
    WHERE c.changed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND c.changed_at <= a.requested_at)
  WHERE rk = 1
), ent AS (
  SELECT a.request_id, a.user_id, unnest(coalesce(l.friends, []::BIGINT[])) AS f
  FROM asked a LEFT JOIN friend_lists l ON l.user_id = a.user_id
), kept AS (
  SELECT e.request_id, e.user_id, e.f FROM ent e
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.request_id = e.request_id AND w.user_id = e.user_id
                    AND w.friend_id = e.f AND w.action = 'remove')
), added AS (
  SELECT request_id, user_id, friend_id AS f FROM w WHERE action = 'add'
), cur AS (SELECT DISTINCT request_id, user_id, f FROM (SELECT * FROM kept UNION ALL SELECT * FROM added)
           WHERE f IS NOT NULL),
q AS (SELECT request_id, least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b
      FROM pair_requests),
s AS (
  SELECT q.request_id, x.f FROM q JOIN cur x ON x.request_id = q.request_id AND x.user_id = q.user_a
  JOIN cur y ON y.request_id = q.request_id AND y.user_id = q.user_b AND y.f = x.f
  WHERE q.user_a <> q.user_b
), agg AS (SELECT request_id, list_sort(list(f)) AS common, count(*) AS n FROM s GROUP BY 1)
SELECT q.request_id, q.user_a, q.user_b, coalesce(agg.common, []::BIGINT[]) AS common,
       coalesce(agg.n, 0) AS n_common
FROM q LEFT JOIN agg ON agg.request_id = q.request_id
WHERE EXISTS (SELECT 1 FROM cur WHERE cur.request_id = q.request_id
              AND cur.user_id IN (q.user_a, q.user_b))
