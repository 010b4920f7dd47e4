SELECT user_a, user_b, friend_id FROM stored_mutuals
