-- Rows whose event time is before the one-hour watermark at arrival.
WITH k AS (SELECT received_at, max(least(changed_at, received_at)) AS m FROM friend_changes GROUP BY received_at),
p AS (
  SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 1 HOUR AS wm FROM k
), flagged AS (
  SELECT c.*, p.wm, coalesce(c.changed_at < p.wm, false) AS late
  FROM friend_changes c JOIN p USING (received_at)
)
SELECT change_id, user_id, friend_id, changed_at, received_at,
       CAST(floor((epoch_us(wm) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM flagged WHERE late
