SELECT coalesce(max(len(postings)), 0) AS max_count FROM archive
