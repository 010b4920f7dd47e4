SELECT row_number() OVER (ORDER BY token, file_name, byte_offset) AS line_no,
       concat(token, chr(9), CAST(postings AS VARCHAR)) AS line
FROM archive
