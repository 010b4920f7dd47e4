SELECT token, file_name, count(*) AS n_postings, min(byte_offset) AS first_offset,
       max(byte_offset) AS last_offset
FROM occurrences
GROUP BY ALL
