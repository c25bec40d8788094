SELECT * FROM bronze_ingest ORDER BY file_id, line_no LIMIT 5
