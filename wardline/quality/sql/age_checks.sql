SELECT min(age_low) AS age_min_observed, max(age_high) AS age_max_observed,
       count(age) - count(age_low) AS age_invalid_rows, count(*) FILTER (age_high > 120) AS age_out_of_0_120
FROM cleaned
