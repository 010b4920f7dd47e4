WITH pieces AS (
    SELECT *, split_part(line, chr(9), 1) AS user_text,
           rtrim(split_part(line, chr(9), 2), ',') AS list_text
    FROM friend_lines
), numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN TRY_CAST(x AS BIGINT) END
               FOR x IN list_prepend(user_text, string_split(list_text, ','))] AS ids
    FROM pieces
)
SELECT file_name, byte_offset, line,
       CASE WHEN list_text = '' THEN 'friendless'
            WHEN ids[1] IS NULL THEN 'bad_user'
            WHEN list_count(ids) < len(ids) THEN 'bad_friend'
            ELSE 'good' END AS status,
       CASE WHEN status = 'good' THEN ids[1] END AS user_id,
       CASE WHEN status = 'good' THEN ids[2:] END AS friends
FROM numbers
