SELECT num_active_diabetes_meds, any_dose_changed AS dose_changed,
       count(*) AS n_encounters, avg(n_time_in_hospital) AS mean_los_days,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM cleaned GROUP BY ALL
