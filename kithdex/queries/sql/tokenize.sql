SELECT file_name, byte_offset, field_no, token FROM occurrences
