-- As the ranking by mean friend age, with unknown friends repeating the previous known age.
WITH ages AS (
  SELECT user_id, CAST(2026 - year(birth_date)
         - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
  FROM profiles
), x AS (
  SELECT user_id, generate_subscripts(friends, 1) AS pos, unnest(friends) AS friend_id
  FROM friend_lists
), j AS (
  SELECT x.user_id, x.pos, coalesce(last_value(a.age IGNORE NULLS) OVER (
           PARTITION BY x.user_id ORDER BY x.pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS c
  FROM x LEFT JOIN ages a ON a.user_id = x.friend_id
), m AS (SELECT user_id, avg(c) AS avg_friend_age FROM j GROUP BY user_id)
SELECT row_number() OVER (ORDER BY m.avg_friend_age DESC NULLS LAST, m.user_id) AS rank,
       m.user_id, p.first_name, a.age, p.address, p.city, p.state, m.avg_friend_age
FROM m JOIN profiles p ON p.user_id = m.user_id JOIN ages a ON a.user_id = m.user_id
