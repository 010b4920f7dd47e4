WITH held AS (
    SELECT line_no, token, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT DISTINCT line_no, token FROM occurrences WHERE token <> '')
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT line_no) FROM held) / (a.n * b.n) AS lift
FROM held a JOIN held b USING (line_no)
WHERE a.token < b.token
GROUP BY a.token, b.token, a.n, b.n
HAVING n_both >= 5
