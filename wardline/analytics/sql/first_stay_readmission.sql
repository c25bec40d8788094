SELECT age, count(*) AS n_patients, avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM (
    SELECT DISTINCT ON (patient_nbr) age, back, back_30d
    FROM cleaned WHERE patient_nbr IS NOT NULL AND encounter_id IS NOT NULL
    ORDER BY length(encounter_id), encounter_id, age, readmitted
)
GROUP BY age
