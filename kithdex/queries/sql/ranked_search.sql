WITH hits AS (
    SELECT line_no, token, count(*) AS f, count(*) OVER (PARTITION BY token) AS n,
           sum(count(*)) OVER (PARTITION BY line_no) AS length,
           (SELECT count(*) FROM record_lines) AS n_lines, sum(count(*)) OVER () AS n_tokens
    FROM occurrences
    WHERE token <> ''
    GROUP BY line_no, token
), scores AS (
    SELECT search_id, line_no,
           sum(ln(1 + (n_lines - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / (n_tokens / n_lines)))) AS score
    FROM (SELECT DISTINCT search_id, unnest(terms) AS token FROM saved_searches)
    JOIN hits USING (token)
    GROUP BY ALL
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, line_no) AS place,
       line_no, score
FROM scores
QUALIFY place <= 10
