SELECT * FROM stored_mutual_lists
