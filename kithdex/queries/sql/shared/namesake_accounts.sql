WITH matched AS (
    SELECT user_id, city, min(user_id) OVER (
               PARTITION BY lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), dob
           ) AS main_user_id
    FROM dated_profiles
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND dob IS NOT NULL
)
SELECT m.user_id, main_user_id, coalesce(nullif(m.city, '') = p.city, false) AS same_city,
       (SELECT count(*) FROM edges a JOIN edges b USING (friend_id)
        WHERE a.user_id = m.user_id AND b.user_id = main_user_id) AS n_mutual
FROM matched m JOIN current_profiles p ON p.user_id = main_user_id
WHERE m.user_id <> main_user_id
