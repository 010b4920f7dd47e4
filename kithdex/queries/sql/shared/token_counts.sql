SELECT token, count(*) AS n_occurrences FROM occurrences WHERE token <> '' GROUP BY token
