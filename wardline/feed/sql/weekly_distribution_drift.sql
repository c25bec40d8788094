WITH weeks AS (
    SELECT date_trunc('week', received_on)::DATE AS week_start, count(*) AS n_updates
    FROM distinct_updates GROUP BY ALL
), both_sides AS (
    SELECT date_trunc('week', received_on)::DATE AS week_start, true AS fed, * FROM distinct_updates
    UNION ALL BY NAME
    SELECT week_start, false AS fed, bronze.* FROM bronze JOIN weeks ON true
), counted AS (
    SELECT week_start, column_name, value, count(*) FILTER (fed) AS n_fed, count(*) FILTER (NOT fed) AS n_archived
    FROM both_sides UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (race, gender, age, payer_code, admission_type_id, insulin, readmitted))
    GROUP BY ALL
)
SELECT week_start, column_name, n_updates, count(value) FILTER (n_archived = 0) AS n_new_values,
       sum(abs(n_fed / n_updates - n_archived / (SELECT nullif(count(*), 0) FROM bronze))) / 2 AS drift
FROM counted JOIN weeks USING (week_start) GROUP BY ALL
