SELECT encounter_id, readmitted, readmitted_raw_clean, readmitted_any_flag, readmitted_30d_flag FROM cleaned
