SELECT diag_1_group, count(*) AS n_encounters, count(DISTINCT patient_nbr) AS n_unique_patients,
       avg(n_time_in_hospital) AS mean_los_days,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM cleaned GROUP BY diag_1_group
