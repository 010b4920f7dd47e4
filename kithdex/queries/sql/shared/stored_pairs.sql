SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       count(*) AS n_entries,
       CASE WHEN bool_or(user_id = friend_id) THEN 'self'
            WHEN count(DISTINCT user_id) = 2 THEN 'both'
            WHEN bool_or(user_id < friend_id) THEN 'a'
            ELSE 'b' END AS listed_by
FROM friend_links
WHERE friend_id IS NOT NULL
GROUP BY user_a, user_b
