WITH cells AS (
    SELECT factor, level, count(*) FILTER (outcome = '<30') AS cases, count(*) FILTER (outcome <> '<30') AS others
    FROM (
        SELECT upper(regexp_replace(readmitted, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS outcome, *
        FROM bronze
    ) UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE (outcome))))
    WHERE outcome IN ('NO', '<30', '>30') GROUP BY ALL
), expected AS (
    SELECT *, sum(cases + others) OVER whole AS n,
           nullif((cases + others) * sum(cases) OVER whole / n, 0) AS expected_cases,
           nullif((cases + others) * sum(others) OVER whole / n, 0) AS expected_others
    FROM cells WINDOW whole AS (PARTITION BY factor)
)
SELECT column_name AS factor, count(n) AS n_levels,
       if(n_levels > 1, sum((cases - expected_cases) ^ 2 / expected_cases
                            + (others - expected_others) ^ 2 / expected_others), NULL) AS chi_square,
       sqrt(chi_square / max(n)) AS cramers_v
FROM encounter_columns LEFT JOIN expected ON expected.factor = column_name
WHERE column_name NOT IN ('encounter_id', 'patient_nbr', 'readmitted')
GROUP BY column_name
