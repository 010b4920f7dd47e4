SELECT * FROM stored_pairs
