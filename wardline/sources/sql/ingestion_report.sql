SELECT file_id, count(line_no) AS rows_loaded, len(source_names) AS columns_loaded, rows_in_file,
       rows_in_file - count(line_no) AS rows_rejected_estimated,
       coalesce(array_to_string(source_names, '|'), '') AS column_names
FROM file_headers LEFT JOIN csv_skip_malformed USING (file_id)
GROUP BY file_id, source_names, rows_in_file
