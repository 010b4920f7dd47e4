SELECT word, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_docs,
       CAST(list(DISTINCT doc_id ORDER BY doc_id) AS VARCHAR) AS doc_ids
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\r\n,]+')) AS word FROM documents)
GROUP BY word
