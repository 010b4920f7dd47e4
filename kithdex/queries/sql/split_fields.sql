SELECT file_name, byte_offset, fields FROM records
