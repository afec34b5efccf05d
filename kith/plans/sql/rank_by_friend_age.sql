-- Users with a profile and a list, ranked by the mean age of known friends.
WITH ages AS (
  SELECT user_id, CAST(2026 - year(birth_date)
         - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
  FROM profiles
), x AS (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists),
m AS (
  SELECT x.user_id, avg(a.age) AS avg_friend_age
  FROM x LEFT JOIN ages a ON a.user_id = x.friend_id GROUP BY x.user_id
)
SELECT row_number() OVER (ORDER BY m.avg_friend_age DESC NULLS LAST, m.user_id) AS rank,
       m.user_id, p.first_name, a.age, p.address, p.city, p.state, m.avg_friend_age
FROM m JOIN profiles p ON p.user_id = m.user_id JOIN ages a ON a.user_id = m.user_id
