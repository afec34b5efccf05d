-- Common friends of the default upload pair over scrubbed lists.
WITH f AS (SELECT line_id, string_split(line, chr(9)) AS p FROM friend_list_lines),
scrubbed AS (
  SELECT line_id, CAST(p[1] AS BIGINT) AS user_id,
         list_transform(list_filter(string_split(regexp_replace(p[2], '[^0-9,]', '', 'g'), ','),
                                    lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS friends
  FROM f WHERE len(p) = 2 AND regexp_full_match(p[1], '[0-9]+')
), lists AS (
  SELECT user_id, friends FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) AS rk FROM scrubbed)
  WHERE rk = 1 AND len(friends) > 0
), req AS (
  SELECT 1000501::BIGINT AS a, min(user_id) AS b FROM lists WHERE user_id > 1000523
), q AS (SELECT least(a, b) AS user_a, greatest(a, b) AS user_b FROM req WHERE b IS NOT NULL),
d AS (SELECT DISTINCT user_id AS u, unnest(friends) AS v FROM lists),
s AS (
  SELECT q.user_a, q.user_b, x.v FROM q JOIN d x ON x.u = q.user_a
  JOIN d y ON y.u = q.user_b AND y.v = x.v WHERE q.user_a <> q.user_b
), lookup AS (
  SELECT q.user_a, q.user_b,
         coalesce((SELECT list_sort(list(v)) FROM s), []::BIGINT[]) AS common
  FROM q WHERE q.user_a IN (SELECT u FROM d) OR q.user_b IN (SELECT u FROM d)
)
SELECT * FROM lookup
