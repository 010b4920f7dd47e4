SELECT user_id, dob_raw, file_name, byte_offset,
       (SELECT count(*) FROM parsed_user_lines l WHERE l.user_id = p.user_id) AS n_versions
FROM exported_profiles p
