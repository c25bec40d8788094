SELECT encounter_id, patient_nbr, admission_type_id, discharge_disposition_id, admission_source_id FROM bronze
