SELECT m.user_id AS user_a, m.friend_id AS user_b, n_mutual,
       rank() OVER (ORDER BY n_mutual DESC) AS place,
       a.username AS username_a, b.username AS username_b
FROM edge_mutuals m
LEFT JOIN current_profiles a ON a.user_id = m.user_id
LEFT JOIN current_profiles b ON b.user_id = m.friend_id
WHERE m.user_id < m.friend_id AND n_mutual > 0
QUALIFY place <= 100
