-- For each day of the week, the listed people who were born on it.
WITH week AS (SELECT DATE '2026-03-01' + i::INTEGER AS birthday FROM range(7) AS r(i)),
entries AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM friend_lists)
SELECT e.user_id, e.friend_id, p.first_name, w.birthday, year(w.birthday) - year(p.birth_date) AS turns
FROM entries e JOIN profiles p ON p.user_id = e.friend_id
JOIN week w ON strftime(w.birthday, '%m-%d') = replace(strftime(p.birth_date, '%m-%d'), '02-29', '03-01')
WHERE e.user_id <> e.friend_id AND year(w.birthday) > year(p.birth_date)
