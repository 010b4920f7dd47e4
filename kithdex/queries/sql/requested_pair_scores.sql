WITH common AS (
    SELECT request_id, count(*) AS n, sum(1 / ln(d.n_friends)) AS weight
    FROM pair_requests r
    JOIN edges a ON a.user_id = r.user_id
    JOIN edges b ON b.user_id = r.other_id AND b.friend_id = a.friend_id
    JOIN degrees d ON d.user_id = a.friend_id
    WHERE r.user_id <> r.other_id
    GROUP BY request_id
)
SELECT request_id, e.user_id IS NOT NULL AS are_friends, coalesce(n, 0) AS n_mutual,
       coalesce(n / (a.n_friends + b.n_friends - n), 0) AS jaccard,
       coalesce(weight, 0) AS adamic_adar
FROM pair_requests r
LEFT JOIN common USING (request_id)
LEFT JOIN edges e ON e.user_id = r.user_id AND e.friend_id = r.other_id
LEFT JOIN degrees a ON a.user_id = r.user_id
LEFT JOIN degrees b ON b.user_id = r.other_id
WHERE r.user_id <> r.other_id
