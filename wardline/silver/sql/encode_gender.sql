SELECT encounter_id, gender, gender_clean, gender_female_flag FROM cleaned
