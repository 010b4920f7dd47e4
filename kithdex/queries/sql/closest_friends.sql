WITH scored AS (
    SELECT m.*,
           coalesce(n_mutual / nullif(a.n_friends + b.n_friends - 2 - n_mutual, 0), 0) AS overlap
    FROM edge_mutuals m
    JOIN degrees a ON a.user_id = m.user_id
    JOIN degrees b ON b.user_id = m.friend_id
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY overlap DESC, friend_id) AS place
FROM scored
QUALIFY place <= 3
