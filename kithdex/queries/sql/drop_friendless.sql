SELECT * FROM exported_lists
