SELECT encounter_id, readmitted, back = 1 AS readmitted_any, back_30d = 1 AS readmitted_30d FROM cleaned
