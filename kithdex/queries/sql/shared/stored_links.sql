SELECT DISTINCT user_id, friend_id FROM friend_links WHERE friend_id IS NOT NULL
