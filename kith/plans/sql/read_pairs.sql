-- Shared friends of reciprocal pairs over the parsed upload, with counts.
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, chr(13) || '$', ''), chr(9)) AS p
  FROM friend_list_lines WHERE regexp_replace(line, chr(13) || '$', '') <> ''
), v AS (
  SELECT line_id, len(p) AS n, p[1] AS u, coalesce(regexp_replace(p[2], ',+$', ''), '') AS s FROM l
), c AS (
  SELECT *, CASE WHEN n > 2 THEN 'too_many_fields'
                 WHEN NOT regexp_full_match(u, '[0-9]+') THEN 'bad_user_id'
                 WHEN NOT (s = '' OR regexp_full_match(s, '[0-9]+(,[0-9]+)*')) THEN 'bad_friend_id'
            END AS reason FROM v
), adj AS (
  SELECT CAST(u AS BIGINT) AS user_id,
         CASE WHEN s = '' THEN []::BIGINT[]
              ELSE list_transform(string_split(s, ','), lambda x: CAST(x AS BIGINT)) END AS friends,
         line_id
  FROM (SELECT *, row_number() OVER (PARTITION BY CAST(u AS BIGINT) ORDER BY line_id DESC) AS rk
        FROM c WHERE reason IS NULL) WHERE rk = 1
), e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM adj) WHERE f <> user_id
), r AS (
  SELECT e1.u AS a, e1.v AS b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u WHERE e1.u < e1.v
), cm AS (
  SELECT r.a, r.b, x.v AS w FROM r JOIN e x ON x.u = r.a JOIN e y ON y.u = r.b AND y.v = x.v
  WHERE x.v <> r.a AND x.v <> r.b
), pairs AS (
  SELECT a AS user_a, b AS user_b, list_sort(list(w)) AS common, count(*) AS n_common
  FROM cm GROUP BY a, b
)
SELECT user_a, user_b, common, n_common FROM pairs
