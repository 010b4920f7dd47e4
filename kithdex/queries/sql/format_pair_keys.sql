SELECT user_a, user_b, concat(user_a, ',', user_b) AS key FROM stored_pairs
