WITH listed AS (
    SELECT DISTINCT l.user_id, coalesce(p.dob_raw, 'null') AS dob_raw
    FROM exported_links l LEFT JOIN exported_profiles p ON p.user_id = l.friend_id
), common AS (
    SELECT user_a, user_b, a.dob_raw
    FROM exported_pairs
    JOIN listed a ON a.user_id = user_a
    JOIN listed b ON b.user_id = user_b AND b.dob_raw = a.dob_raw
    WHERE reciprocal
)
SELECT user_a, user_b,
       concat('[', string_agg(dob_raw, ',  ' ORDER BY dob_raw = 'null', dob_raw), ']')
           AS birthdates,
       count(*) FILTER (birth_year > 1995) AS n_born_after
FROM exported_pairs LEFT JOIN common USING (user_a, user_b) LEFT JOIN birth_dates USING (dob_raw)
GROUP BY ALL
