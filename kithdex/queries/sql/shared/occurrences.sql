SELECT line_no, file_name, byte_offset,
       generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS token
FROM records
