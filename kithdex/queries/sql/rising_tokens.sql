WITH compared AS (
    SELECT token, n_occurrences AS n_new, CAST(coalesce(sum(len(postings)), 0) AS BIGINT) AS n_old,
           (n_new + 1) / (n_old + 1) AS growth
    FROM token_counts LEFT JOIN archive USING (token)
    WHERE n_occurrences >= 5
    GROUP BY token, n_occurrences
)
SELECT row_number() OVER (ORDER BY growth DESC, token) AS place, *
FROM compared
QUALIFY place <= 100
