SELECT * EXCLUDE (line_no) FROM current_profiles
