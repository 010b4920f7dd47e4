SELECT l.user_id, min(p.age) AS min_age
FROM stored_links l JOIN dated_profiles p ON p.user_id = l.friend_id
WHERE p.age IS NOT NULL
GROUP BY l.user_id
