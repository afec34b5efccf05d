-- Each list entry with the friend's age on 2026-03-01, NULL when unknown.
WITH ages AS (
  SELECT user_id, CAST(2026 - year(birth_date)
         - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
  FROM profiles WHERE birth_date IS NOT NULL
), x AS (
  SELECT user_id, CAST(generate_subscripts(friends, 1) - 1 AS INT) AS pos,
         unnest(friends) AS friend_id FROM friend_lists
)
SELECT x.user_id, x.pos, x.friend_id, a.age AS friend_age
FROM x LEFT JOIN ages a ON a.user_id = x.friend_id
