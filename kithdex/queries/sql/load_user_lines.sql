SELECT l.* EXCLUDE (fields), p.user_id IS NOT NULL AS is_current
FROM parsed_user_lines l LEFT JOIN exported_profiles p USING (file_name, byte_offset)
