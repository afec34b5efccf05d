-- One row per list entry with its 0-based position.
SELECT user_id, CAST(generate_subscripts(friends, 1) - 1 AS INT) AS pos,
       unnest(friends) AS friend_id
FROM friend_lists
