-- Reciprocal pairs whose shared count differs before and after the changes.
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
),
before_pairs_e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f <> user_id
), before_pairs_r AS (
  SELECT e1.u AS a, e1.v AS b FROM before_pairs_e e1 JOIN before_pairs_e e2 ON e1.u = e2.v AND e1.v = e2.u
  WHERE e1.u < e1.v
), before_pairs_c AS (
  SELECT r.a, r.b, x.v AS w FROM before_pairs_r r JOIN before_pairs_e x ON x.u = r.a
  JOIN before_pairs_e y ON y.u = r.b AND y.v = x.v WHERE x.v <> r.a AND x.v <> r.b
), before_pairs AS (
  SELECT a AS user_a, b AS user_b, list_sort(list(w)) AS common, count(*) AS n_common
  FROM before_pairs_c GROUP BY a, b
),
after_pairs_e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM merged) WHERE f <> user_id
), after_pairs_r AS (
  SELECT e1.u AS a, e1.v AS b FROM after_pairs_e e1 JOIN after_pairs_e e2 ON e1.u = e2.v AND e1.v = e2.u
  WHERE e1.u < e1.v
), after_pairs_c AS (
  SELECT r.a, r.b, x.v AS w FROM after_pairs_r r JOIN after_pairs_e x ON x.u = r.a
  JOIN after_pairs_e y ON y.u = r.b AND y.v = x.v WHERE x.v <> r.a AND x.v <> r.b
), after_pairs AS (
  SELECT a AS user_a, b AS user_b, list_sort(list(w)) AS common, count(*) AS n_common
  FROM after_pairs_c GROUP BY a, b
)
SELECT coalesce(b.user_a, a.user_a) AS user_a, coalesce(b.user_b, a.user_b) AS user_b,
       coalesce(b.n_common, 0) AS before, coalesce(a.n_common, 0) AS after
FROM before_pairs b FULL JOIN after_pairs a ON a.user_a = b.user_a AND a.user_b = b.user_b
WHERE coalesce(b.n_common, 0) <> coalesce(a.n_common, 0)
