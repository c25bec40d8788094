SELECT patient_nbr, encounter_id, count(*) OVER earlier + 1 AS stay_no,
       last(encounter_id) OVER earlier AS previous_encounter_id, los_days, readmitted_30d,
       avg(los_days) OVER earlier AS prior_mean_los_days,
       count(*) FILTER (readmitted_30d) OVER earlier AS prior_readmissions_30d
FROM (
    SELECT patient_nbr, encounter_id, max(n_time_in_hospital) AS los_days, max(back_30d) = 1 AS readmitted_30d
    FROM cleaned WHERE patient_nbr IS NOT NULL AND encounter_id IS NOT NULL GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY patient_nbr ORDER BY length(encounter_id), encounter_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
