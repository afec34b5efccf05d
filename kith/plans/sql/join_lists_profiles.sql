-- Each user id with its list and profile fields, whichever exist.
SELECT coalesce(l.user_id, p.user_id) AS user_id, l.friends,
       coalesce(len(l.friends) > 0, false) AS has_list, p.user_id IS NOT NULL AS has_profile,
       p.first_name, p.city, p.birth_date
FROM friend_lists l FULL JOIN profiles p ON p.user_id = l.user_id
