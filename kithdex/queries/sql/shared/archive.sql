SELECT file_name, byte_offset, token, postings FROM parsed_index_lines WHERE status = 'good'
