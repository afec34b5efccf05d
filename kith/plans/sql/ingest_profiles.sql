-- The typed profile table an upload loads into: latest accepted line per id.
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
SELECT CAST(k AS BIGINT) AS user_id, p[2] AS first_name, p[3] AS last_name, p[4] AS address,
       p[5] AS city, p[6] AS state, p[7] AS zip, p[8] AS country, p[9] AS login,
       CASE WHEN regexp_full_match(p[10], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(p[10], '%m/%d/%Y') AS DATE) END AS birth_date, line_id
FROM (SELECT *, row_number() OVER (PARTITION BY CAST(k AS BIGINT) ORDER BY line_id DESC) AS rk
      FROM pc WHERE reason IS NULL) WHERE rk = 1
