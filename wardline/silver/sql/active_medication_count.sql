SELECT encounter_id, num_active_diabetes_meds FROM cleaned
