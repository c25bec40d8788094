SELECT file_id, count(*) - 1 AS rows_in_file FROM extract_lines GROUP BY file_id
