SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       count(*) = 2 AS reciprocal
FROM exported_links
GROUP BY ALL
