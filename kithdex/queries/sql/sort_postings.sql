SELECT * REPLACE (list_sort(postings) AS postings) FROM archive
