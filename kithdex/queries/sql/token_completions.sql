SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY n_occurrences DESC, token) AS place,
       token, n_occurrences
FROM (SELECT DISTINCT *, unnest([left(token, n) FOR n IN [1, 2, 3, 4]]) AS prefix FROM token_counts)
QUALIFY place <= 5
