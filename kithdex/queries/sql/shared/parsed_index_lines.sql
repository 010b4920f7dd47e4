WITH pieces AS (
    SELECT *, string_split(line, chr(9)) AS parts, parts[-1] AS list_text FROM index_lines
), numbers AS (
    SELECT *, CASE WHEN list_text = '[]' THEN [] ELSE
              [CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN TRY_CAST(x AS BIGINT) END
               FOR x IN string_split(list_text[2:-2], ',')] END AS n
    FROM pieces
)
SELECT file_name, byte_offset,
       CASE WHEN len(parts) < 2 THEN 'no_tab'
            WHEN list_text LIKE '[%]' AND list_count(n) = len(n) THEN 'good'
            ELSE 'bad_list' END AS status,
       CASE WHEN status = 'good' THEN array_to_string(parts[:-2], chr(9)) END AS token,
       CASE WHEN status = 'good' THEN n END AS postings
FROM numbers
