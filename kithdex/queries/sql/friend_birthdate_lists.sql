SELECT e.file_name, e.byte_offset, e.user_id,
       concat('[', string_agg(coalesce(p.dob_raw, 'null'), ', ' ORDER BY pos), ']') AS birthdates,
       count(*) AS n_entries, count(*) FILTER (p.user_id IS NULL) AS n_unknown
FROM exported_entries e LEFT JOIN exported_profiles p ON p.user_id = e.friend_id
GROUP BY ALL
