SELECT * FROM parsed_index_lines
