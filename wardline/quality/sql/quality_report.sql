SELECT *
FROM table_shape
JOIN (SELECT sum(missing_count)::BIGINT AS missing_values FROM missing_profile) ON true
JOIN duplicate_rows ON true
JOIN duplicate_keys ON true
JOIN age_checks ON true
JOIN stay_range_checks ON true
JOIN gender_domain_check ON true
