-- Per UTC day: adds, removes, active users and late changes.
WITH once AS (
  SELECT change_id, any_value(user_id) AS user_id, any_value(action) AS action,
         any_value(changed_at) AS changed_at, min(received_at) AS received_at
  FROM friend_changes GROUP BY change_id
)
SELECT CAST(changed_at AS DATE) AS day, count(*) FILTER (WHERE action = 'add') AS adds,
       count(*) FILTER (WHERE action = 'remove') AS removes, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE received_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM once GROUP BY 1
