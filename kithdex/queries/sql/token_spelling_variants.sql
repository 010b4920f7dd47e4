SELECT token, first(token) OVER (variants ORDER BY n_occurrences DESC, token) AS usual_token,
       n_occurrences, CAST(sum(n_occurrences) OVER variants AS BIGINT) AS n_group
FROM token_counts
WHERE trim(token, ' ') <> ''
WINDOW variants AS (PARTITION BY lower(trim(token, ' ')))
QUALIFY count(*) OVER variants > 1
