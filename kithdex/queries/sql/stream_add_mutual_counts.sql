SELECT event_id, user_id, friend_id, count(mutual_id) AS n_mutual, min(mutual_id) AS first_mutual_id
FROM adds
LEFT JOIN (
    SELECT event_id, a.friend_id AS mutual_id
    FROM adds e
    JOIN edges a ON a.user_id = e.user_id
    JOIN edges b ON b.user_id = e.friend_id AND b.friend_id = a.friend_id
) USING (event_id)
WHERE user_id <> friend_id
GROUP BY ALL
