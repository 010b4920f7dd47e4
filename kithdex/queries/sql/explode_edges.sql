SELECT * FROM exported_entries
