SELECT e.user_id, age AS min_age, friend_id
FROM adds e JOIN dated_profiles p ON p.user_id = e.friend_id
WHERE e.user_id <> e.friend_id AND age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.user_id ORDER BY age, friend_id) = 1
