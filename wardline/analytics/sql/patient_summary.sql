SELECT patient_nbr, count(*) AS n_rows, count(DISTINCT encounter_id) AS n_stays,
       first(encounter_id ORDER BY length(encounter_id), encounter_id) AS first_encounter_id,
       first(encounter_id ORDER BY length(encounter_id) DESC, encounter_id DESC) AS last_encounter_id,
       count(DISTINCT encounter_id) FILTER (back_30d = 1) AS n_readmitted_30d,
       avg(n_time_in_hospital) AS mean_los_days,
       len(list_distinct(flatten(list([diag_1_clean, diag_2_clean, diag_3_clean])))) AS n_diagnosis_codes
FROM cleaned WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr
