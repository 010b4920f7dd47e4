SELECT user_a, user_b,
       concat('[', string_agg(coalesce(dob_raw, 'null'), ', ' ORDER BY dob_raw NULLS LAST)
                       FILTER (friend_id IS NOT NULL), ']') AS birthdates,
       count(*) FILTER (birth_year > 1995) AS n_born_after
FROM stored_pairs
LEFT JOIN stored_mutuals USING (user_a, user_b)
LEFT JOIN dated_profiles p ON p.user_id = friend_id
GROUP BY ALL
