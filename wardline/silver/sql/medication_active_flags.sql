SELECT encounter_id, COLUMNS('^dose_(.*)') AS "\1_clean",
       (COLUMNS('^dose_(.*)') <> 'no')::BIGINT AS "\1_clean_active_flag"
FROM cleaned
