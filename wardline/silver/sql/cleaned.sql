-- Bronze with everything that is derived from a single row. Text is kept; t_ is trimmed and n_ is a count.
WITH read AS (
    SELECT *,
           regexp_replace(COLUMNS(*)::VARCHAR, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS "t_\0",
           CASE WHEN regexp_full_match(COLUMNS('^(?:time_in|num|number)_.*'),
                                       '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN COLUMNS('^(?:time_in|num|number)_.*') END AS "numeral_\0"
    FROM bronze
), recoded AS (
    SELECT *,
           CASE WHEN try_cast(COLUMNS('^numeral_(.*)') AS DECIMAL(38, 18)) % 1 = 0
                THEN try_cast(try_cast(COLUMNS('^numeral_(.*)') AS DECIMAL(38, 18)) AS BIGINT) END AS "n_\1",
           MAP {'No': 'no', 'Steady': 'steady', 'Up': 'increased', 'Down': 'decreased'}
               [COLUMNS('^t_(.*(?:formin|ide|zone)|acarbose|miglitol|citoglipton|insulin)$')] AS "dose_\1",
           upper(replace(nullif(nullif(COLUMNS('^t_(diag_\d)$'), ''), '?'), chr(223), 'SS')) AS "\1_clean",
           nullif(nullif(nullif(COLUMNS('^t_(a1cresult|max_glu_serum)$'), ''), '?'), 'None') AS "\1_clean",
           CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' WHEN 'Unknown/Invalid' THEN 'U' END
               AS gender_clean,
           CASE WHEN t_race = 'AfricanAmerican' THEN 'African American'
                WHEN t_race IN ('Caucasian', 'Asian', 'Hispanic', 'Other') THEN t_race END AS race_clean,
           upper(t_readmitted) AS readmitted_raw_clean,
           CASE WHEN regexp_replace(t_age, '[\s\v\x85\pZ]', ' ', 'g') SIMILAR TO '\[ *\+?\d{1,18} *- *\+?\d{1,18} *\)'
                THEN regexp_extract_all(t_age, '\d+') END AS bounds,
           try_cast(numeral_time_in_hospital AS DOUBLE) AS stay
    FROM read
)
SELECT *,
       CASE WHEN COLUMNS('^(diag_\d)_clean$') IS NULL THEN NULL
            WHEN COLUMNS('^(diag_\d)_clean$') LIKE '250%' THEN 'diabetes'
            WHEN COLUMNS('^(diag_\d)_clean$') SIMILAR TO '0*(459|519|579)\.0*[1-9].*' THEN 'other'
            WHEN COLUMNS('^(diag_\d)_clean$') SIMILAR TO '0*(39|4[0-5])\d(\D.*)?' THEN 'circulatory'
            WHEN COLUMNS('^(diag_\d)_clean$') SIMILAR TO '0*(4[6-9]|5[01])\d(\D.*)?' THEN 'respiratory'
            WHEN COLUMNS('^(diag_\d)_clean$') SIMILAR TO '0*5[2-7]\d(\D.*)?' THEN 'digestive'
            ELSE 'other' END AS "\1_group",
       len(list_filter(list_value(*COLUMNS('^dose_')), lambda dose: dose <> 'no')) AS num_active_diabetes_meds,
       list_has_any(list_value(*COLUMNS('^dose_')), ['increased', 'decreased']) AS any_dose_changed,
       CASE gender_clean WHEN 'F' THEN 1 WHEN 'M' THEN 0 END::BIGINT AS gender_female_flag,
       CASE readmitted_raw_clean WHEN 'NO' THEN 0 WHEN '<30' THEN 1 WHEN '>30' THEN 1 END::BIGINT
           AS readmitted_any_flag,
       CASE readmitted_raw_clean WHEN 'NO' THEN 0 WHEN '<30' THEN 1 WHEN '>30' THEN 0 END::BIGINT
           AS readmitted_30d_flag,
       (readmitted_raw_clean IS DISTINCT FROM 'NO')::INT AS back,
       (readmitted_raw_clean IS NOT DISTINCT FROM '<30')::INT AS back_30d,
       bounds[1]::BIGINT AS age_low,
       bounds[2]::BIGINT AS age_high,
       age IS NOT NULL AND coalesce(age_high > 120, true) AS age_fails,
       coalesce(stay NOT BETWEEN 1 AND 14, true) AS stay_fails,
       gender IS NOT NULL AND gender_clean IS NULL AS gender_fails
FROM recoded
