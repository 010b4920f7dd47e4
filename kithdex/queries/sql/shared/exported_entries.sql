SELECT file_name, byte_offset, user_id,
       CAST(generate_subscripts(friends, 1) - 1 AS INTEGER) AS pos, unnest(friends) AS friend_id
FROM exported_lists
