-- Lookups that name each user, and those of two users with an id in both lists.
WITH entries AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM friend_lists),
hits AS (
  SELECT DISTINCT r.request_id FROM pair_requests r
  JOIN entries a ON a.user_id = r.user_a JOIN entries b ON b.user_id = r.user_b AND b.friend_id = a.friend_id
  WHERE r.user_a <> r.user_b
), named AS (
  SELECT request_id, user_a AS user_id FROM pair_requests UNION SELECT request_id, user_b FROM pair_requests
)
SELECT user_id, count(*) AS requests, count(h.request_id) AS found
FROM named LEFT JOIN hits h USING (request_id) GROUP BY user_id
