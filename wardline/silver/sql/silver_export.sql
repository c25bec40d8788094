WITH names AS (
    SELECT list(column_name ORDER BY column_no) AS delivered FROM encounter_columns
), listed AS (
    SELECT delivered || ['diag_1_clean', 'diag_2_clean', 'diag_3_clean', 'diag_1_group']
           || flatten([[drug || '_clean', drug || '_clean_active_flag'] FOR drug IN delivered[25:47]])
           || ['num_active_diabetes_meds', 'gender_clean', 'gender_female_flag', 'race_clean',
               'readmitted_raw_clean', 'readmitted_any_flag', 'readmitted_30d_flag', 'a1cresult_clean',
               'max_glu_serum_clean', 'admission_type_desc', 'discharge_disposition_desc',
               'admission_source_desc'] AS in_order
    FROM names
), totals AS (
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (n > 0) AS n_filled, sum(n)::BIGINT AS total_chars
    FROM (SELECT coalesce(length(COLUMNS(*)::VARCHAR), 0) FROM silver_encounters)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT unnest(['parquet', 'csv']) AS file_format, column_name,
       list_position(in_order, column_name) AS column_no, coalesce(COLUMNS('^(n|total)_'), 0)
FROM (SELECT in_order, unnest(in_order) AS column_name FROM listed) LEFT JOIN totals USING (column_name)
