-- DuckDB measures edit distance in bytes. So each character is first replaced by one byte: its
-- first position in the term, which is exact for terms of up to 126 distinct characters.
WITH unknown AS (
    SELECT unnest(terms) AS term FROM saved_searches EXCEPT SELECT token FROM token_counts
), spelled AS (
    SELECT term, list_distinct(string_split(term, '')) AS letters FROM unknown WHERE term <> ''
), near AS (
    SELECT term, token, n_occurrences, levenshtein(
               array_to_string([chr(list_position(letters, c))
                                FOR c IN string_split(term, '')], ''),
               array_to_string([chr(coalesce(list_position(letters, c), 127))
                                FOR c IN string_split(token, '')], '')) AS distance
    FROM spelled JOIN token_counts ON abs(length(term) - length(token)) <= 2
)
SELECT s.term, token AS suggestion, distance, n_occurrences
FROM spelled s LEFT JOIN near ON near.term = s.term AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY s.term ORDER BY distance, n_occurrences DESC, token) = 1
