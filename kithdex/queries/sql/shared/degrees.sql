SELECT user_id, count(*) AS n_friends FROM edges GROUP BY user_id
