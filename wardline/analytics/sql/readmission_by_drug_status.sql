SELECT drug, status, count(*) AS n_encounters, count(*) / (SELECT count(*) FROM bronze) AS share_of_encounters,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM (SELECT back, back_30d, COLUMNS('^dose_(.*)') AS "\1" FROM cleaned)
UNPIVOT INCLUDE NULLS (status FOR drug IN (COLUMNS(* EXCLUDE (back, back_30d))))
GROUP BY drug, status
