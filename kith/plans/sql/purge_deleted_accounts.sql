-- Rows left and entries or rows removed once accounts without list and profile are gone.
WITH known AS (SELECT user_id FROM friend_lists UNION SELECT user_id FROM profiles),
entries AS (SELECT unnest(friends) AS friend_id FROM friend_lists),
log AS (SELECT user_id IN (FROM known) AND friend_id IN (FROM known) AS stays FROM friend_changes),
asked AS (SELECT user_a IN (FROM known) AND user_b IN (FROM known) AS stays FROM pair_requests)
SELECT 'friend_lists' AS table_name, (SELECT count(*) FROM friend_lists) AS rows,
       count(*) FILTER (WHERE friend_id NOT IN (FROM known)) AS removed FROM entries
UNION ALL SELECT 'friend_changes', count(*) FILTER (WHERE stays), count(*) FILTER (WHERE NOT stays) FROM log
UNION ALL SELECT 'pair_requests', count(*) FILTER (WHERE stays), count(*) FILTER (WHERE NOT stays) FROM asked
