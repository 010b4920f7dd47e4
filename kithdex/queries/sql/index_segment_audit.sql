SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (status <> 'good') AS n_bad,
       count(*) FILTER (len(postings) = 0) AS n_empty,
       count(*) FILTER (postings::VARCHAR[] <> list_sort(postings::VARCHAR[])) AS n_unsorted,
       count(DISTINCT token) AS n_tokens,
       coalesce(sum(len(postings)), 0)::BIGINT AS n_postings,
       min(list_min(postings)) AS first_line,
       max(list_max(postings)) AS last_line
FROM parsed_index_lines
GROUP BY file_name
