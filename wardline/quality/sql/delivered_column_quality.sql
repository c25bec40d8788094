-- with bronze as bronze_ingest
WITH listed AS (
    SELECT file_id, column_name, if(column_name IN names, 'delivered', 'absent') AS status
    FROM file_headers JOIN encounter_columns ON true
    UNION
    SELECT file_id, column_name, 'unknown'
    FROM (SELECT file_id, unnest(names) AS column_name FROM file_headers)
    ANTI JOIN encounter_columns USING (column_name)
), missing AS (
    SELECT file_id, name AS column_name, count(*) AS n_missing FROM delivered_cells WHERE value IS NULL GROUP BY ALL
)
SELECT file_id, column_name, status, row_count AS n_rows,
       if(status = 'absent', NULL, coalesce(n_missing, 0)) AS missing_count,
       missing_count / nullif(row_count, 0) AS missing_pct,
       CASE if(status = 'absent', NULL, column_name)
            WHEN 'encounter_id' THEN duplicates_by_encounter_id WHEN 'age' THEN age_failures
            WHEN 'time_in_hospital' THEN stay_failures WHEN 'gender' THEN gender_failures END AS n_failures
FROM listed JOIN quality_by_file USING (file_id) LEFT JOIN missing USING (file_id, column_name)
