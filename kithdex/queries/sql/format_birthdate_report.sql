WITH listed AS (
    SELECT DISTINCT l.user_id, coalesce(p.dob_raw, 'null') AS dob_raw
    FROM stored_links l LEFT JOIN current_profiles p ON p.user_id = l.friend_id
), common AS (
    SELECT user_a, user_b, a.dob_raw
    FROM stored_pairs
    JOIN listed a ON a.user_id = user_a
    JOIN listed b ON b.user_id = user_b AND b.dob_raw = a.dob_raw
    WHERE listed_by = 'both'
)
SELECT concat(user_a, ',', user_b) AS key,
       concat('[', string_agg(dob_raw, ',  ' ORDER BY dob_raw = 'null', dob_raw), '], ',
              count(*) FILTER (birth_year > 1995)) AS value
FROM stored_pairs LEFT JOIN common USING (user_a, user_b) LEFT JOIN birth_dates USING (dob_raw)
GROUP BY user_a, user_b
