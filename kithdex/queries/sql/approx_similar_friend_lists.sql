WITH counts AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_mutual
    FROM edges a JOIN edges b USING (friend_id)
    WHERE a.user_id < b.user_id
    GROUP BY ALL
)
SELECT c.*, n_mutual / (a.n_friends + b.n_friends - n_mutual) AS jaccard
FROM counts c JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b
WHERE least(a.n_friends, b.n_friends) >= 5
  AND 10 * n_mutual >= 7 * (a.n_friends + b.n_friends - n_mutual)
