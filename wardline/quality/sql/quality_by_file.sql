-- with bronze as bronze_ingest
SELECT file_id, count(line_no) AS row_count, missing_values,
       count(*) FILTER (age_fails) AS age_failures, count(*) FILTER (stay_fails) AS stay_failures,
       count(*) FILTER (gender_fails) AS gender_failures,
       count(line_no) - count(DISTINCT [encounter_id]) FILTER (line_no IS NOT NULL) AS duplicates_by_encounter_id,
       count(*) FILTER (first_file < file_id) AS seen_in_earlier_file
FROM file_contents
LEFT JOIN cleaned USING (file_id)
LEFT JOIN (SELECT encounter_id, min(file_id) AS first_file FROM bronze GROUP BY ALL) USING (encounter_id)
GROUP BY file_id, missing_values
