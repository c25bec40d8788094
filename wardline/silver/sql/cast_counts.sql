SELECT encounter_id, COLUMNS('^n_(.*)') AS "\1" FROM cleaned
