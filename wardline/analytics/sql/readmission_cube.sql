SELECT coalesce(nullif(concat_ws('|',
           if(grouping(age) = 0, 'age', NULL), if(grouping(insulin) = 0, 'insulin', NULL),
           if(grouping(gender_clean) = 0, 'gender_clean', NULL), if(grouping(race_clean) = 0, 'race_clean', NULL)
       ), ''), 'all') AS grouped_by,
       age, insulin, gender_clean, race_clean, count(*) AS n_encounters,
       count(DISTINCT patient_nbr) AS n_unique_patients, avg(n_time_in_hospital) AS mean_los_days,
       count(readmitted_any_flag) AS n_known_outcome, avg(readmitted_any_flag) AS any_flag_rate,
       avg(readmitted_30d_flag) AS flag_30d_rate
FROM cleaned GROUP BY CUBE (age, insulin, gender_clean, race_clean) HAVING count(*) > 0
