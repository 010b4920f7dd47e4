SELECT line_no, list(token ORDER BY token) AS tokens, count(*) AS n_tokens
FROM (SELECT token, unnest(postings) AS line_no FROM archive)
GROUP BY line_no
