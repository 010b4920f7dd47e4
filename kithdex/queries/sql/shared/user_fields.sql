SELECT file_name, byte_offset,
       CASE WHEN regexp_full_match(line, ',+') THEN []
            ELSE string_split(rtrim(line, ','), ',') END AS fields
FROM user_lines
