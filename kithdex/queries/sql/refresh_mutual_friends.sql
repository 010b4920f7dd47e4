WITH pairs AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           count(*) = 2 AS reciprocal
    FROM updated_links
    GROUP BY ALL
), common AS (
    SELECT user_a, user_b, list(a.friend_id ORDER BY a.friend_id) AS ids
    FROM pairs
    JOIN updated_links a ON a.user_id = user_a
    JOIN updated_links b ON b.user_id = user_b AND b.friend_id = a.friend_id
    WHERE reciprocal
    GROUP BY ALL
), rebuilt AS (
    SELECT user_a, user_b, coalesce(ids, []) AS after
    FROM pairs LEFT JOIN common USING (user_a, user_b)
)
SELECT user_a, user_b,
       CASE WHEN mutual_friends IS NULL THEN 'insert'
            WHEN after IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       len(mutual_friends) AS n_before, len(after) AS n_after
FROM stored_mutual_lists FULL JOIN rebuilt USING (user_a, user_b)
WHERE mutual_friends IS DISTINCT FROM after
