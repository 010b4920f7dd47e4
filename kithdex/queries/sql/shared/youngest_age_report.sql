SELECT e.user_id, min(age) AS min_age
FROM exported_entries e
JOIN exported_profiles p ON p.user_id = e.friend_id
JOIN birth_dates USING (dob_raw)
WHERE age IS NOT NULL
GROUP BY e.file_name, e.byte_offset, e.user_id
