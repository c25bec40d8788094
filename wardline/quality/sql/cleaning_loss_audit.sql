WITH counted AS (
    SELECT column_name, raw_value, count(*) AS n_rows,
           regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare
    FROM encounters UNPIVOT (raw_value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, raw_value, if(list_contains(in_records, raw_value), 'bronze', 'silver') AS lost_at, n_rows
FROM counted JOIN encounter_columns USING (column_name) JOIN markers ON true
WHERE lost_at = 'bronze' OR CASE
    WHEN column_name SIMILAR TO '(time_in|num|number)_.*' THEN NOT coalesce(
        raw_value SIMILAR TO '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
        AND try_cast(raw_value AS DECIMAL(38, 18)) = try_cast(try_cast(raw_value AS DECIMAL(38, 18)) AS BIGINT),
        false)
    WHEN column_name = 'gender' THEN raw_value NOT IN ('Male', 'Female', 'Unknown/Invalid')
    WHEN column_name SIMILAR TO 'diag_\d' THEN bare IN ('', '?')
    WHEN column_name IN ('a1cresult', 'max_glu_serum') THEN bare IN ('', '?', 'None')
    WHEN column_no BETWEEN 25 AND 47 THEN bare NOT IN ('No', 'Steady', 'Up', 'Down')
    WHEN column_name = 'race' THEN bare NOT IN ('Caucasian', 'AfricanAmerican', 'Asian', 'Hispanic', 'Other')
    WHEN column_name = 'readmitted' THEN upper(bare) NOT IN ('NO', '<30', '>30')
END
