SELECT chapter, category, count(*) AS n_encounters, avg(n_time_in_hospital) AS mean_los_days,
       avg(back) AS readmission_rate_any, avg(back_30d) AS readmission_rate_30d
FROM cleaned LEFT JOIN LATERAL (
    SELECT chapter, category FROM diagnosis_ranges
    WHERE code_kind = if(diag_1_clean[1] IN ('V', 'E'), diag_1_clean[1], 'N')
      AND try_cast(regexp_extract(diag_1_clean, '^[VE]?(\d+)', 1) AS HUGEINT) BETWEEN low_code AND high_code
    ORDER BY high_code::BIGINT - low_code, range_id LIMIT 1
) ON true
GROUP BY chapter, category
