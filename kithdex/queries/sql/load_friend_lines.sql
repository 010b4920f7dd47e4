SELECT * EXCLUDE (line) FROM parsed_friend_lines
