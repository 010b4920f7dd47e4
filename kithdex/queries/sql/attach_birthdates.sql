SELECT l.*, p.dob_raw FROM stored_links l LEFT JOIN current_profiles p ON p.user_id = l.friend_id
