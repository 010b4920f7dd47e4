SELECT e.file_name, e.byte_offset, e.user_id, count(*) FILTER (birth_year > 1995) AS n_born_after
FROM exported_entries e
LEFT JOIN exported_profiles p ON p.user_id = e.friend_id
LEFT JOIN birth_dates USING (dob_raw)
GROUP BY ALL
