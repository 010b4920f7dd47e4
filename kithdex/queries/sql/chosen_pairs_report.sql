WITH judged AS (
    SELECT request_id, user_a || ',' || user_b || chr(9) || mutual_friends AS text,
           CASE WHEN user_id IS NULL OR other_id IS NULL THEN 'no_id'
                WHEN user_a IS NULL THEN 'not_linked'
                WHEN request_id > min(request_id) OVER (PARTITION BY user_a, user_b) THEN 'repeat'
                ELSE 'reported' END AS status
    FROM pair_requests
    LEFT JOIN mutual_friends_report
        ON user_a = least(user_id, other_id) AND user_b = greatest(user_id, other_id)
        AND user_id IS NOT NULL AND other_id IS NOT NULL
)
SELECT request_id, status,
       if(status = 'reported', row_number() OVER (PARTITION BY status ORDER BY request_id), NULL)
           AS line_no,
       if(status = 'reported', text, NULL) AS line
FROM judged
