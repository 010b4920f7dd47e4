SELECT concat('[', string_agg(token, ', ' ORDER BY token), ']') AS tokens,
       coalesce(max(len(postings)), 0) AS max_count
FROM archive
WHERE len(postings) = (SELECT max(len(postings)) FROM archive)
