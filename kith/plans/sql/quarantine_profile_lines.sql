-- Rejected profile lines with the reason.
WITH pl AS (
  SELECT line_id, file_name, line,
         string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), ',+$', ''), ',') AS p
  FROM profile_lines
), pc AS (
  SELECT *, trim(p[1]) AS k,
         CASE WHEN len(p) <> 10 THEN 'field_count'
              WHEN NOT regexp_full_match(trim(p[1]), '[0-9]+') THEN 'bad_user_id' END AS reason
  FROM pl
)
SELECT line_id, file_name, line, reason FROM pc WHERE reason IS NOT NULL
