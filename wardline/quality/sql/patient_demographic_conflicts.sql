SELECT patient_nbr, count(*) AS n_rows, count(DISTINCT gender_female_flag) AS n_genders,
       count(DISTINCT race_clean) AS n_races, min(age_low) AS age_low_min, max(age_low) AS age_low_max
FROM cleaned WHERE patient_nbr IS NOT NULL
GROUP BY patient_nbr
HAVING n_genders > 1 OR n_races > 1 OR age_low_max > age_low_min + 10
