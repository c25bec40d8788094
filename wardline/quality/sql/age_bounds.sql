SELECT encounter_id, age, age_low, age_high,
       CASE WHEN age IS NULL THEN 'missing' WHEN age_low IS NULL THEN 'invalid'
            WHEN age_high > 120 THEN 'out_of_range' ELSE 'ok' END AS age_status
FROM cleaned
