-- Every figure of the four summaries, with the position of its row.
SELECT 'summary_overall_metrics' AS report, 1::BIGINT AS row_no, metric,
       NULL::VARCHAR AS group_1, NULL::VARCHAR AS group_2, metric_value
FROM overall_summary UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'readmission_by_age', dense_rank() OVER (ORDER BY age), metric, age, NULL, metric_value
FROM readmission_by_age UNPIVOT (metric_value FOR metric IN (n_encounters, readmission_rate))
UNION ALL
SELECT 'readmission_by_insulin', dense_rank() OVER (ORDER BY insulin), metric, insulin, NULL, metric_value
FROM readmission_by_insulin UNPIVOT (metric_value FOR metric IN (n_encounters, readmission_rate))
UNION ALL
SELECT 'race_gender_summary', dense_rank() OVER (ORDER BY race, gender), metric, race, gender, metric_value
FROM race_gender_summary
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (n_encounters, mean_los_days, readmission_rate))
