SELECT medical_specialty, count(*) AS n_encounters, sum(back_30d)::BIGINT AS n_observed,
       fsum(rate) AS n_expected, sum(back_30d) / nullif(fsum(rate), 0) AS observed_to_expected
FROM (SELECT medical_specialty, back_30d, avg(back_30d) OVER (PARTITION BY age, diag_1_group) AS rate FROM cleaned)
GROUP BY medical_specialty
