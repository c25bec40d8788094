SELECT admission_type_desc, admission_source_desc, discharge_disposition_desc,
       count(*) AS n_encounters, avg(n_time_in_hospital) AS mean_los_days,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM described GROUP BY ALL
