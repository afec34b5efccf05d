-- The twenty ids listed by most other users, with name and city.
WITH e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), c AS (SELECT v AS user_id, count(*) AS listed_by FROM e GROUP BY v)
SELECT CAST(row_number() OVER (ORDER BY listed_by DESC, c.user_id) AS INT) AS rank,
       c.user_id, listed_by, p.first_name, p.city
FROM c LEFT JOIN profiles p ON p.user_id = c.user_id
ORDER BY listed_by DESC, c.user_id LIMIT 20
