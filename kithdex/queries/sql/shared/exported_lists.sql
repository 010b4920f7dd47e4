SELECT file_name, byte_offset, user_id, friends FROM parsed_friend_lines WHERE status = 'good'
