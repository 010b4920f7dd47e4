SELECT file_name, byte_offset, fields,
       CASE WHEN len(fields) < 10 THEN 'short'
            WHEN NOT regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
                 OR TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
            ELSE 'good' END AS status,
       CASE WHEN status = 'good' THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
       CASE WHEN status = 'good' THEN fields[10] END AS dob_raw
FROM user_fields
