SELECT file_id, line_no,
       CASE WHEN len(fields) = 0 THEN 'blank'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN len(fields) < len(names) THEN 'too_few_fields' END AS problem,
       len(fields)::INT AS n_fields, len(names)::INT AS header_fields,
       problem = 'too_few_fields' AS loaded, line_text
FROM split_lines JOIN file_headers USING (file_id)
WHERE problem IS NOT NULL
