SELECT lab, lab_result, count(*) AS n_encounters, avg(any_dose_changed::INT) AS dose_change_rate,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM (
    SELECT *, unnest(['a1cresult', 'max_glu_serum']) AS lab,
           unnest([a1cresult_clean, max_glu_serum_clean]) AS lab_result
    FROM cleaned
)
GROUP BY lab, lab_result
