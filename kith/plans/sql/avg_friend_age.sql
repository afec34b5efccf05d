-- Per list row with entries: entries, known entries and their mean age.
WITH ages AS (
  SELECT user_id, CAST(2026 - year(birth_date)
         - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
  FROM profiles WHERE birth_date IS NOT NULL
), x AS (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists)
SELECT x.user_id, CAST(count(*) AS INT) AS entries, CAST(count(a.age) AS INT) AS known,
       avg(a.age) AS avg_friend_age
FROM x LEFT JOIN ages a ON a.user_id = x.friend_id GROUP BY x.user_id
