WITH old AS (
    SELECT token, unnest(postings) AS line_no FROM archive
), merged AS (
    SELECT token, line_no, false AS is_new FROM old
    UNION ALL
    SELECT token, line_no + (SELECT coalesce(max(line_no), 0) FROM old), true FROM occurrences
)
SELECT token, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM merged
GROUP BY token
