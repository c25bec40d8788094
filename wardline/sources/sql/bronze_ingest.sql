SELECT file_id, line_no,
       CASE WHEN NOT list_contains(in_records, COLUMNS(r.* EXCLUDE (file_id, line_no)))
            THEN COLUMNS(r.* EXCLUDE (file_id, line_no)) END
FROM raw_rows r JOIN markers ON true
