-- Completed years on 2026-03-01 for every profile.
SELECT user_id, birth_date,
       CAST(2026 - year(birth_date)
            - CASE WHEN month(birth_date) * 100 + day(birth_date) > 301 THEN 1 ELSE 0 END AS INT) AS age
FROM profiles
