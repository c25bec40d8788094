SELECT count(*) AS n_encounters, count(DISTINCT patient_nbr) AS n_unique_patients,
       avg(n_time_in_hospital) AS mean_length_of_stay_days,
       median(n_time_in_hospital::DOUBLE) AS median_length_of_stay_days,
       avg(n_num_medications) AS mean_num_medications,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM summarised
