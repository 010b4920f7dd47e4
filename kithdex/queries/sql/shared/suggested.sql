WITH counts AS (
    SELECT a.user_id, b.user_id AS candidate_id, count(*) AS n_mutual
    FROM edges a JOIN edges b USING (friend_id)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING n_mutual >= 2
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, candidate_id) AS place
FROM counts c ANTI JOIN edges e ON e.user_id = c.user_id AND e.friend_id = c.candidate_id
QUALIFY place <= 10
