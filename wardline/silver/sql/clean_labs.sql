SELECT encounter_id, a1cresult, max_glu_serum, a1cresult_clean, max_glu_serum_clean FROM cleaned
