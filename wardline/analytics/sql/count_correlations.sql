WITH cells AS MATERIALIZED (
    SELECT * FROM (
        SELECT row_number() OVER () AS row_id, COLUMNS('^n_(.*)') AS "\1", num_active_diabetes_meds,
               readmitted_30d_flag
        FROM (SELECT 'every pair is listed, even without rows') LEFT JOIN cleaned ON true
    ) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT a.variable AS variable_a, b.variable AS variable_b, regr_count(a.value, b.value)::BIGINT AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.variable < b.variable
GROUP BY ALL
