-- All list rows tagged U and all profile rows tagged R.
SELECT user_id, 'U' AS tag, friends, NULL::VARCHAR AS first_name, NULL::VARCHAR AS city,
       NULL::DATE AS birth_date FROM friend_lists
UNION ALL
SELECT user_id, 'R', NULL::BIGINT[], first_name, city, birth_date FROM profiles
