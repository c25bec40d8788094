SELECT encounter_id, COLUMNS('^diag_\d(_clean)?$') FROM cleaned
