-- Scrubbed lists of lines with two tab fields and a digit-only user.
WITH f AS (SELECT line_id, string_split(line, chr(9)) AS p FROM friend_list_lines),
scrubbed AS (
  SELECT line_id, CAST(p[1] AS BIGINT) AS user_id,
         list_transform(list_filter(string_split(regexp_replace(p[2], '[^0-9,]', '', 'g'), ','),
                                    lambda x: x <> ''), lambda x: CAST(x AS BIGINT)) AS friends
  FROM f WHERE len(p) = 2 AND regexp_full_match(p[1], '[0-9]+')
)
SELECT * FROM scrubbed
