SELECT file_name, byte_offset, user_id, list(friend_id ORDER BY first_pos) AS friends
FROM (SELECT * EXCLUDE (pos), min(pos) AS first_pos FROM exported_entries GROUP BY ALL)
GROUP BY ALL
