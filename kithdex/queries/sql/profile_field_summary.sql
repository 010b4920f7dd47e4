WITH counts AS (
    SELECT field_no, token, count(*) AS n
    FROM (SELECT generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS token
          FROM user_fields)
    GROUP BY ALL
)
SELECT field_no, CAST(sum(n) AS BIGINT) AS n_values,
       coalesce(max(n) FILTER (token = ''), 0) AS n_empty,
       count(*) FILTER (token <> '') AS n_distinct,
       first(token ORDER BY n DESC, token) FILTER (token <> '') AS top_token,
       coalesce(max(n) FILTER (token <> ''), 0) AS top_count
FROM counts
GROUP BY field_no
