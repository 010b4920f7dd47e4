SELECT line_no, field_no, token FROM occurrences
