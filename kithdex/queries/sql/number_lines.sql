SELECT * EXCLUDE (fields) FROM records
