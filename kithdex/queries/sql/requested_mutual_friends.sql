SELECT user_a, user_b, CAST(mutual_friends AS VARCHAR) AS mutual_friends
FROM stored_mutual_lists JOIN asked_pairs USING (user_a, user_b)
