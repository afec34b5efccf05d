-- Each list entry's age, or the nearest earlier known age in the list, or 0.
WITH ages AS (
  SELECT user_id, CAST(2026 - year(birth_date)
         - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
  FROM profiles WHERE birth_date IS NOT NULL
), x AS (
  SELECT user_id, CAST(generate_subscripts(friends, 1) - 1 AS INT) AS pos,
         unnest(friends) AS friend_id FROM friend_lists
), j AS (
  SELECT x.*, a.age FROM x LEFT JOIN ages a ON a.user_id = x.friend_id
)
SELECT user_id, pos, friend_id,
       CAST(coalesce(last_value(age IGNORE NULLS) OVER (
            PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INT)
         AS carried_age
FROM j
