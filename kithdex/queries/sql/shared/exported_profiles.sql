SELECT * FROM parsed_user_lines
WHERE status = 'good'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, byte_offset DESC) = 1
