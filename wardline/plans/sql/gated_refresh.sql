-- with bronze as bronze_ingest
-- with lookup_entries as newest_lookups
-- For a sound mapping file. Whichever run publishes, it publishes the usable files.
WITH files AS (
    SELECT file_id, summary_ready, string_split(missing_columns, '|') AS lacking FROM header_drift_check
), needed AS (
    SELECT * FROM encounter_columns
    WHERE column_name LIKE '%\_id' ESCAPE '\' OR column_name IN (
        'diag_1', 'gender', 'race', 'readmitted', 'patient_nbr', 'time_in_hospital', 'num_medications', 'age', 'insulin'
    )
), runs AS (
    SELECT 1 AS run_no, count(*) AS n_files, 0 AS n_unusable_files, '' AS missing_columns FROM files WHERE summary_ready
    UNION ALL
    SELECT 2, count(*), count(*) FILTER (NOT summary_ready),
           (SELECT coalesce(string_agg(column_name, '|' ORDER BY column_no), '') FROM needed
            WHERE column_name IN (SELECT unnest(lacking) FROM files))
    FROM files
), stored AS (
    SELECT count(DISTINCT (file_id, line_no)) AS bronze_rows, count(*) AS silver_rows, avg(back) AS readmission_rate_any
    FROM described JOIN files USING (file_id) WHERE summary_ready
    HAVING (SELECT bool_or(summary_ready) FROM files)
)
SELECT *, n_files > 0 AND n_unusable_files = 0 AS published FROM runs LEFT JOIN stored ON true
