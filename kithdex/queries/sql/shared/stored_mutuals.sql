-- The ids on both lists of two users who list each other.
SELECT p.user_a, p.user_b, a.friend_id
FROM stored_pairs p
JOIN stored_links a ON a.user_id = p.user_a
JOIN stored_links b ON b.user_id = p.user_b AND b.friend_id = a.friend_id
WHERE p.listed_by = 'both'
