WITH stays AS (
    SELECT patient_nbr, encounter_id,
           if(count(DISTINCT dose_insulin) = 1, min(dose_insulin), 'unknown') AS to_status
    FROM cleaned WHERE patient_nbr IS NOT NULL AND encounter_id IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT lag(to_status) OVER (PARTITION BY patient_nbr ORDER BY length(encounter_id), encounter_id)
               AS from_status,
           to_status
    FROM stays
)
SELECT from_status, to_status, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_of_from
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status
