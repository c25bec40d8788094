-- What the star schema's facts and dimensions say together, without the keys.
SELECT encounter_id, patient_nbr, age, gender_clean, race_clean, diag_1_clean, diag_1_group, COLUMNS('_desc$'),
       time_in_hospital, num_active_diabetes_meds, readmitted_any_flag, readmitted_30d_flag
FROM silver_encounters
