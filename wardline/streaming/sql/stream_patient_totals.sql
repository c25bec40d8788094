-- with bronze as winning_updates
SELECT patient_nbr, count(*) AS n_encounters, sum(back_30d)::BIGINT AS n_readmitted_30d,
       max(changed_at) AS last_changed_at
FROM cleaned WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr
