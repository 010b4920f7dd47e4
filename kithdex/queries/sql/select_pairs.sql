SELECT * FROM stored_pairs JOIN asked_pairs USING (user_a, user_b)
