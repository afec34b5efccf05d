-- Unsorted age report over the raw uploads, carry-mode means.
WITH ll AS (
  SELECT line_id, string_split(regexp_replace(line, chr(13) || '$', ''), chr(9)) AS p
  FROM friend_list_lines
), lu AS (
  SELECT line_id, CAST(p[1] AS BIGINT) AS user_id, regexp_replace(p[2], ',+$', '') AS s
  FROM ll WHERE len(p) = 2 AND regexp_full_match(p[1], '[0-9]+')
), lists AS (
  SELECT user_id, string_split(s, ',') AS entries
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) AS rk
        FROM lu WHERE s <> '') WHERE rk = 1
), pl AS (
  SELECT line_id,
         string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), ',+$', ''), ',') AS p
  FROM profile_lines
), pk AS (
  SELECT line_id, trim(p[1]) AS k, p FROM pl
  WHERE len(p) = 10 AND regexp_full_match(trim(p[1]), '[0-9]+')
), prof AS (
  SELECT k, CAST(k AS BIGINT) AS user_id, p[2] AS first_name, p[4] AS address, p[5] AS city,
         p[6] AS state, CASE WHEN regexp_full_match(p[10], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(p[10], '%m/%d/%Y') AS DATE) END AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY line_id DESC) AS rk FROM pk)
  WHERE rk = 1
), ages AS (
  SELECT *, CAST(2026 - year(b) - CASE WHEN month(b) * 100 + day(b) > 301 THEN 1 ELSE 0 END AS INT)
         AS age FROM prof
), ent AS (
  SELECT user_id, generate_subscripts(entries, 1) AS pos, unnest(entries) AS entry FROM lists
), car AS (
  SELECT ent.user_id, coalesce(last_value(a.age IGNORE NULLS) OVER (
           PARTITION BY ent.user_id ORDER BY ent.pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c
  FROM ent LEFT JOIN ages a ON a.k = ent.entry AND a.age IS NOT NULL
), m AS (SELECT user_id, avg(c) AS v FROM car GROUP BY user_id),
report AS (
  SELECT coalesce(m.user_id, a.user_id) AS user_id,
         CASE WHEN m.user_id IS NOT NULL AND a.user_id IS NOT NULL THEN a.first_name END AS first_name,
         CASE WHEN m.user_id IS NOT NULL AND a.user_id IS NOT NULL THEN a.age END AS age,
         CASE WHEN m.user_id IS NOT NULL AND a.user_id IS NOT NULL THEN a.address END AS address,
         CASE WHEN m.user_id IS NOT NULL AND a.user_id IS NOT NULL THEN a.city END AS city,
         CASE WHEN m.user_id IS NOT NULL AND a.user_id IS NOT NULL THEN a.state END AS state,
         CASE WHEN m.user_id IS NOT NULL AND a.user_id IS NOT NULL THEN m.v END AS avg_friend_age
  FROM m FULL JOIN ages a ON a.user_id = m.user_id
)
SELECT * FROM report
