WITH wanted AS (
    SELECT DISTINCT search_id, unnest(terms) AS token FROM saved_searches
), banned AS (
    SELECT search_id, unnest(banned_terms) AS token FROM saved_searches
)
SELECT search_id, line_no
FROM wanted w JOIN occurrences USING (token)
GROUP BY search_id, line_no
HAVING count(DISTINCT token) = (SELECT count(token) FROM wanted WHERE search_id = w.search_id)
EXCEPT
SELECT search_id, line_no FROM banned JOIN occurrences USING (token)
