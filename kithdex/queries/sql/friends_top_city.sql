WITH counts AS (
    SELECT e.user_id, city, count(*) AS n_there
    FROM edges e JOIN current_profiles p ON p.user_id = e.friend_id
    WHERE city <> ''
    GROUP BY ALL
)
SELECT c.*, CAST(sum(n_there) OVER (PARTITION BY user_id) AS BIGINT) AS n_located,
       c.city = nullif(own.city, '') AS is_own_city
FROM counts c LEFT JOIN current_profiles own USING (user_id)
QUALIFY n_there = max(n_there) OVER (PARTITION BY user_id)
