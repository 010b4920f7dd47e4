WITH counts AS (
    SELECT token, count(*) AS n, max(count(*)) OVER () AS top
    FROM (SELECT unnest(fields) AS token FROM user_fields)
    GROUP BY token
)
SELECT concat('[', string_agg(token, ', ' ORDER BY token) FILTER (n = top), ']') AS tokens,
       coalesce(max(n), 0) AS max_count, count(*) AS n_tokens,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_postings
FROM counts
