SELECT user_a, user_b,
       coalesce(list(friend_id ORDER BY friend_id) FILTER (friend_id IS NOT NULL), [])
           AS mutual_friends
FROM stored_pairs LEFT JOIN stored_mutuals USING (user_a, user_b)
GROUP BY ALL
