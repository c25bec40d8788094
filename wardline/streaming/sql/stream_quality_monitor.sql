-- with bronze as updates
SELECT received_on, count(*) AS n_rows, count(*) FILTER (age_fails) AS age_failures,
       count(*) FILTER (stay_fails) AS stay_failures, count(*) FILTER (gender_fails) AS gender_failures,
       count(*) FILTER (age_fails OR stay_fails OR gender_fails) AS failed_rows,
       failed_rows * 10 > n_rows AS alert
FROM cleaned GROUP BY received_on
