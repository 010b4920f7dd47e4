SELECT l.user_id, count(*) FILTER (l.friend_id IS NULL) AS n_null,
       count(DISTINCT l.friend_id) AS n_listed,
       count(l.friend_id) - count(DISTINCT l.friend_id) AS n_repeats,
       count(*) FILTER (l.friend_id = l.user_id) > 0 AS lists_self,
       count(DISTINCT l.friend_id) FILTER (back.user_id IS NULL) AS n_one_sided,
       count(DISTINCT l.friend_id) FILTER (p.user_id IS NULL) AS n_no_profile,
       l.user_id IN (SELECT user_id FROM user_profiles) AS has_profile
FROM friend_links l
LEFT JOIN stored_links back ON back.user_id = l.friend_id AND back.friend_id = l.user_id
LEFT JOIN current_profiles p ON p.user_id = l.friend_id
GROUP BY l.user_id
