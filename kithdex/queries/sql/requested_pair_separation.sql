WITH one AS (
    SELECT request_id, other_id, friend_id AS reached FROM pair_requests JOIN edges USING (user_id)
), two AS (
    SELECT request_id, other_id, e.friend_id AS reached FROM one JOIN edges e ON e.user_id = reached
), paths AS (
    SELECT request_id, 0 AS hops FROM pair_requests WHERE user_id = other_id
    UNION ALL
    SELECT request_id, 1 FROM one WHERE reached = other_id
    UNION ALL
    SELECT request_id, 2 FROM two WHERE reached = other_id
    UNION ALL
    SELECT request_id, 3
    FROM two SEMI JOIN edges e ON e.user_id = reached AND e.friend_id = other_id
)
SELECT request_id, CAST(min(hops) AS BIGINT) AS hops
FROM pair_requests LEFT JOIN paths USING (request_id)
WHERE user_id IS NOT NULL AND other_id IS NOT NULL
GROUP BY request_id
