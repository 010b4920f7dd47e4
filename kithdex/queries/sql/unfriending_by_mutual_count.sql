WITH removed AS (
    SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
    FROM usable_events
    WHERE op = 'remove'
)
SELECT n_mutual, count(*) AS n_friendships, count(user_a) AS n_broken,
       count(user_a) / count(*) AS broken_share
FROM edge_mutuals LEFT JOIN removed ON user_a = user_id AND user_b = friend_id
WHERE user_id < friend_id
GROUP BY n_mutual
