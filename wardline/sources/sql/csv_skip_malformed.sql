SELECT file_id, line_no, len(fields)::INT AS n_fields, line_text
FROM split_lines JOIN file_headers USING (file_id)
WHERE NOT is_header AND len(fields) BETWEEN 1 AND len(names)
