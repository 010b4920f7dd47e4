-- Each friendship from both sides, with its number of mutual friends.
SELECT user_id, friend_id, count(third) AS n_mutual
FROM edges
LEFT JOIN (
    SELECT e.user_id, e.friend_id, a.friend_id AS third
    FROM edges e
    JOIN edges a ON a.user_id = e.user_id
    JOIN edges b ON b.user_id = e.friend_id AND b.friend_id = a.friend_id
) USING (user_id, friend_id)
GROUP BY ALL
