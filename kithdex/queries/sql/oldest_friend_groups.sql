WITH means AS (
    SELECT e.user_id, count(*) AS n_aged, CAST(sum(age) AS DOUBLE) / count(*) AS mean_age
    FROM edges e JOIN dated_profiles p ON p.user_id = e.friend_id
    WHERE age BETWEEN 0 AND 120
    GROUP BY e.user_id
)
SELECT province, row_number() OVER (PARTITION BY province ORDER BY mean_age DESC, user_id) AS place,
       user_id, username, city, n_aged, mean_age
FROM means JOIN current_profiles USING (user_id)
WHERE n_aged >= 5 AND province <> ''
QUALIFY place <= 10
