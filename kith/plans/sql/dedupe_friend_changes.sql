-- The first copy of each change to arrive, with the first device that any copy names.
SELECT change_id, arg_min(user_id, received_at) AS user_id, arg_min(friend_id, received_at) AS friend_id,
       arg_min(action, received_at) AS action, arg_min(changed_at, received_at) AS changed_at,
       min(received_at) AS received_at,
       arg_min(device, received_at) FILTER (WHERE device IS NOT NULL) AS device
FROM friend_changes GROUP BY change_id
