-- Profiles without a birth date: mean known friend age, rounded half up.
WITH ages AS (
  SELECT user_id, CAST(2026 - year(birth_date)
         - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
  FROM profiles WHERE birth_date IS NOT NULL
), x AS (
  SELECT l.user_id, unnest(l.friends) AS friend_id FROM friend_lists l
  JOIN profiles p ON p.user_id = l.user_id WHERE p.birth_date IS NULL
)
SELECT x.user_id, CAST(count(a.age) AS INT) AS known,
       CAST(floor(sum(a.age) / count(a.age) + 0.5) AS INT) AS est_age
FROM x JOIN ages a ON a.user_id = x.friend_id GROUP BY x.user_id
