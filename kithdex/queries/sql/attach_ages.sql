SELECT l.*, p.age
FROM stored_links l JOIN dated_profiles p ON p.user_id = l.friend_id
WHERE p.age IS NOT NULL
