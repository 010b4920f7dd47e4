SELECT token, CAST(list(line_no ORDER BY CAST(line_no AS VARCHAR)) AS VARCHAR) AS postings,
       count(*) AS n_postings
FROM occurrences
GROUP BY token
