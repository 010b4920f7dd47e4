WITH users AS (
    SELECT u.user_id, count(e.friend_id) AS n_friends, sum(d.n_friends) AS friend_degrees
    FROM (SELECT DISTINCT user_id FROM friend_links) u
    LEFT JOIN edges e ON e.user_id = u.user_id
    LEFT JOIN degrees d ON d.user_id = e.friend_id
    GROUP BY u.user_id
)
SELECT n_friends, count(*) AS n_users,
       sum(count(*)) OVER (ORDER BY n_friends DESC) / sum(count(*)) OVER () AS share_at_least,
       sum(friend_degrees) / sum(n_friends) AS mean_friend_degree
FROM users
GROUP BY n_friends
