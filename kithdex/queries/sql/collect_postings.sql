SELECT token, page_no, CAST(list(line_no ORDER BY line_no) AS VARCHAR) AS postings
FROM (
    SELECT *, (row_number() OVER (PARTITION BY token ORDER BY line_no) + 999) // 1000 AS page_no
    FROM occurrences
)
GROUP BY token, page_no
