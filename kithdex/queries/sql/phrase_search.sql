SELECT search_id, line_no, count(*) AS n_matches, min(field_no) AS first_field
FROM (SELECT search_id, [term FOR term IN terms IF term IS NOT NULL] AS phrase FROM saved_searches)
JOIN occurrences ON token = phrase[1]
JOIN records USING (line_no)
WHERE fields[field_no + 1:field_no + len(phrase)] = phrase
GROUP BY ALL
