WITH sizes AS (
    SELECT user_id, count(*) AS n FROM stored_links GROUP BY user_id
), common AS (
    SELECT user_a, user_b, count(*) AS n
    FROM stored_pairs
    JOIN stored_links a ON a.user_id = user_a
    JOIN stored_links b ON b.user_id = user_b AND b.friend_id = a.friend_id
    GROUP BY ALL
)
SELECT user_a, user_b, listed_by = 'both' AS reciprocal, coalesce(a.n, 0) AS n_listed_a,
       coalesce(b.n, 0) AS n_listed_b, coalesce(common.n, 0) AS n_shared
FROM stored_pairs
LEFT JOIN common USING (user_a, user_b)
LEFT JOIN sizes a ON a.user_id = user_a
LEFT JOIN sizes b ON b.user_id = user_b
