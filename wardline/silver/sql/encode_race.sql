SELECT encounter_id, race, race_clean FROM cleaned
