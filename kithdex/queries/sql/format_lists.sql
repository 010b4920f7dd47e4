SELECT file_name, byte_offset, token, CAST(postings AS VARCHAR) AS text FROM archive
