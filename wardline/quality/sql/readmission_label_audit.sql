SELECT outcome, has_later_stay, count(*) AS n_rows, count(DISTINCT patient_nbr) AS n_patients,
       count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS share_of_outcome
FROM (
    SELECT patient_nbr, if(readmitted_any_flag IS NULL, 'unknown', readmitted_raw_clean) AS outcome,
           rank() OVER (PARTITION BY patient_nbr ORDER BY length(encounter_id) DESC, encounter_id DESC) > 1
               AS has_later_stay
    FROM cleaned WHERE patient_nbr IS NOT NULL AND encounter_id IS NOT NULL
)
GROUP BY outcome, has_later_stay
