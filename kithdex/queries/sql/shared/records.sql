SELECT row_number() OVER (ORDER BY file_name, byte_offset) AS line_no, file_name, byte_offset, line,
       CASE WHEN regexp_full_match(line, ',+') THEN []
            ELSE string_split(rtrim(line, ','), ',') END AS fields
FROM record_lines
