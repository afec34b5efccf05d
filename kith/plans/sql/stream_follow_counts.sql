-- Hourly adds and removes per listed user, first copies that were not late.
WITH k AS (SELECT received_at, max(least(changed_at, received_at)) AS m FROM friend_changes GROUP BY received_at),
p AS (
  SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 1 HOUR AS wm FROM k
), flagged AS (
  SELECT c.*, p.wm, coalesce(c.changed_at < p.wm, false) AS late
  FROM friend_changes c JOIN p USING (received_at)
), first AS (
  SELECT change_id, arg_min(friend_id, received_at) AS friend_id, arg_min(action, received_at) AS action,
         arg_min(changed_at, received_at) AS changed_at, arg_min(late, received_at) AS late
  FROM flagged GROUP BY change_id
)
SELECT friend_id, date_trunc('hour', changed_at) AS window_start,
       count(*) FILTER (WHERE action = 'add') AS adds, count(*) FILTER (WHERE action = 'remove') AS removes,
       count(*) FILTER (WHERE action = 'add') - count(*) FILTER (WHERE action = 'remove') AS net
FROM first WHERE NOT late GROUP BY 1, 2
