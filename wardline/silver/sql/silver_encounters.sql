SELECT encounter_id, patient_nbr, race, gender, age, weight,
       admission_type_id, discharge_disposition_id, admission_source_id, payer_code, medical_specialty,
       diag_1, diag_2, diag_3, max_glu_serum, a1cresult, change, diabetesmed, readmitted,
       COLUMNS('^n_(.*)') AS "\1",
       COLUMNS(lambda name: name SIMILAR TO '(.*(formin|ide|zone)|acarbose|miglitol|citoglipton|insulin)'
                            AND name NOT SIMILAR TO '(t|dose)_.*'),
       COLUMNS('_clean$'), diag_1_group,
       COLUMNS('^dose_(.*)') AS "\1_clean",
       (COLUMNS('^dose_(.*)') <> 'no')::BIGINT AS "\1_clean_active_flag",
       num_active_diabetes_meds, COLUMNS('_flag$'), COLUMNS('_desc$')
FROM described
