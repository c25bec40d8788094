-- The encounter columns of the rows that the raw files load.
SELECT * EXCLUDE (file_id, line_no) FROM bronze_ingest
