SELECT e.file_name, e.byte_offset, e.user_id, list(p.dob_raw ORDER BY pos) AS birthdates
FROM exported_entries e LEFT JOIN exported_profiles p ON p.user_id = e.friend_id
GROUP BY ALL
