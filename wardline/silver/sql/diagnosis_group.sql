SELECT encounter_id, diag_1, diag_1_clean, diag_1_group FROM cleaned
