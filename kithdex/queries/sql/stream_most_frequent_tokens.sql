SELECT token, count(*) AS n_occurrences, rank() OVER (ORDER BY count(*) DESC) AS place
FROM occurrences
GROUP BY token
QUALIFY place <= 20
