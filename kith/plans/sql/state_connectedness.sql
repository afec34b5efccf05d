-- Friendships between each two states, relative to their numbers of users.
WITH entries AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM friend_lists),
users AS (SELECT state, count(*) AS n FROM profiles WHERE state IS NOT NULL GROUP BY state),
between_states AS (
  SELECT least(p.state, q.state) AS state_a, greatest(p.state, q.state) AS state_b, count(*) AS friendships
  FROM entries a JOIN entries b ON b.user_id = a.friend_id AND b.friend_id = a.user_id AND a.user_id < b.user_id
  JOIN profiles p ON p.user_id = a.user_id JOIN profiles q ON q.user_id = b.user_id
  WHERE p.state IS NOT NULL AND q.state IS NOT NULL GROUP BY 1, 2
)
SELECT state_a, state_b, friendships, x.n AS users_a, y.n AS users_b, friendships / (x.n * y.n) AS connectedness
FROM between_states JOIN users x ON x.state = state_a JOIN users y ON y.state = state_b
