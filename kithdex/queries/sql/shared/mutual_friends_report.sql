SELECT user_a, user_b, coalesce(CAST(ids AS VARCHAR), '[]') AS mutual_friends
FROM exported_pairs
LEFT JOIN (
    SELECT user_a, user_b, list(a.friend_id ORDER BY a.friend_id) AS ids
    FROM exported_pairs
    JOIN exported_links a ON a.user_id = user_a
    JOIN exported_links b ON b.user_id = user_b AND b.friend_id = a.friend_id
    WHERE reciprocal
    GROUP BY ALL
) USING (user_a, user_b)
