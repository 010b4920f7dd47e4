WITH seconds AS (
    SELECT user_id, main_user_id FROM namesake_accounts WHERE n_mutual >= 2
), moved AS (
    SELECT l.user_id AS old_user, l.friend_id AS old_friend,
           coalesce(a.main_user_id, l.user_id) AS user_id,
           coalesce(b.main_user_id, l.friend_id) AS friend_id
    FROM stored_links l
    LEFT JOIN seconds a ON a.user_id = l.user_id
    LEFT JOIN seconds b ON b.user_id = l.friend_id
)
SELECT user_id, friend_id, count(*) AS n_sources,
       bool_or(old_user = user_id AND old_friend = friend_id) AS was_stored
FROM moved
WHERE user_id <> friend_id OR old_user = old_friend
GROUP BY user_id, friend_id
