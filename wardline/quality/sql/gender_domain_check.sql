SELECT coalesce(string_agg(gender, '|' ORDER BY gender), '') AS gender_unique_values,
       coalesce(string_agg(gender, '|' ORDER BY gender)
                FILTER (gender NOT IN ('Male', 'Female', 'Unknown/Invalid')), '') AS gender_invalid_values
FROM (SELECT DISTINCT gender FROM bronze)
