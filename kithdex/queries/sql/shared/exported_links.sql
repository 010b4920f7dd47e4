SELECT DISTINCT user_id, friend_id FROM exported_entries
