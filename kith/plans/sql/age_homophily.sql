-- Per ten-year band of own age, the mean of users' mean known friend ages.
WITH ages AS (
  SELECT user_id, CAST(2026 - year(birth_date)
         - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
  FROM profiles
), x AS (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists),
m AS (
  SELECT x.user_id, avg(a.age) AS v FROM x LEFT JOIN ages a ON a.user_id = x.friend_id
  GROUP BY x.user_id
)
SELECT CAST(floor(a.age / 10) * 10 AS INT) AS band, count(*) AS users, avg(m.v) AS mean_friend_age
FROM m JOIN ages a ON a.user_id = m.user_id
WHERE a.age IS NOT NULL AND m.v IS NOT NULL GROUP BY 1
