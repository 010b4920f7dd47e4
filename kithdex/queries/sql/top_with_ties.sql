SELECT coalesce(list(token ORDER BY token), []) AS tokens,
       coalesce(max(n_occurrences), 0) AS max_count
FROM token_counts
WHERE n_occurrences = (SELECT max(n_occurrences) FROM token_counts)
