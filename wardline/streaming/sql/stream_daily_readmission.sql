-- with bronze as distinct_updates
SELECT make_timestamp(epoch_us(changed_at))::DATE AS changed_on, insulin, count(*) AS n_updates,
       avg(n_time_in_hospital) AS mean_los_days,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM cleaned GROUP BY ALL
