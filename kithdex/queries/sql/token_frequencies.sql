SELECT token, count(*) AS n_occurrences, count(DISTINCT line_no) AS n_lines,
       rank() OVER (ORDER BY count(*) DESC) AS freq_rank
FROM occurrences
GROUP BY token
