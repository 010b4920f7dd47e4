SELECT token, page_no, min(line_no) AS first_line, max(line_no) AS last_line,
       list(line_no ORDER BY line_no) AS postings
FROM (SELECT token, line_no,
             (row_number() OVER (PARTITION BY token ORDER BY line_no) + 999) // 1000 AS page_no
      FROM occurrences)
GROUP BY ALL
