-- The de-identified export without its tokens.
SELECT if(suppressed, NULL, COLUMNS('^(age|gender_clean|race_clean)$')), suppressed, diag_1_group,
       n_time_in_hospital AS time_in_hospital, num_active_diabetes_meds, readmitted_30d_flag
FROM (
    SELECT *, count(DISTINCT patient_nbr) OVER (PARTITION BY age, gender_clean, race_clean) < 10 AS suppressed
    FROM cleaned
)
