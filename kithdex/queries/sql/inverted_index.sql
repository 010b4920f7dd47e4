SELECT token, postings FROM index_report
