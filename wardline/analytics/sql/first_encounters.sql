SELECT * FROM bronze ORDER BY length(encounter_id), COLUMNS(*) LIMIT 5
