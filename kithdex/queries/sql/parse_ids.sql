SELECT * EXCLUDE (status) FROM parsed_friend_lines
