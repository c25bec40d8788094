WITH RECURSIVE given AS MATERIALIZED (
    SELECT row_id, back_30d, drug
    FROM (SELECT row_number() OVER () AS row_id, back_30d, COLUMNS('^dose_(.*)') AS "\1" FROM cleaned)
    UNPIVOT (status FOR drug IN (COLUMNS(* EXCLUDE (row_id, back_30d))))
    WHERE status <> 'no'
), subsets AS (
    SELECT row_id, back_30d, [drug] AS members FROM given
    UNION ALL
    SELECT s.row_id, s.back_30d, list_append(members, drug)
    FROM subsets s JOIN given g ON s.row_id = g.row_id AND drug > members[-1]
)
SELECT array_to_string(members, '|') AS drugs, len(members)::INT AS n_drugs, count(*) AS n_encounters,
       avg(back_30d) AS readmission_rate_30d
FROM subsets GROUP BY members HAVING count(*) * 1000 >= (SELECT count(*) FROM bronze)
