-- The typed friend-list table an upload loads into: latest valid line per user.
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
)
SELECT * FROM adj
