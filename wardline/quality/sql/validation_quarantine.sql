SELECT encounter_id, patient_nbr, age, time_in_hospital, gender,
       concat_ws('|',
           CASE WHEN age IS NOT NULL AND age_low IS NULL THEN 'age_invalid' END,
           CASE WHEN age_high > 120 THEN 'age_out_of_0_120' END,
           CASE WHEN stay IS NULL THEN 'stay_invalid' WHEN stay < 1 THEN 'stay_less_than_1'
                WHEN stay > 14 THEN 'stay_greater_than_14' END,
           CASE WHEN gender_fails THEN 'gender_invalid' END,
           CASE WHEN count(encounter_id) OVER (PARTITION BY encounter_id) > 1 THEN 'duplicate_encounter_id' END
       ) AS failed_rules
FROM cleaned
QUALIFY failed_rules <> ''
