WITH compared AS (
    SELECT generate_subscripts(archived, 1) AS column_no, unnest(archived) AS was, unnest(fed) AS now
    FROM (SELECT encounter_id, list_value(*COLUMNS(*)) AS archived FROM bronze)
    JOIN (
        SELECT encounter_id, list_value(*COLUMNS(* EXCLUDE (update_id, changed_at, n_updates))) AS fed
        FROM winning_updates
    ) USING (encounter_id)
)
SELECT column_name, count(compared.column_no) FILTER (was IS NOT DISTINCT FROM now) AS n_same,
       count(now) FILTER (was IS NULL) AS n_filled_in, count(was) FILTER (now IS NULL) AS n_cleared,
       count(*) FILTER (was <> now) AS n_changed
FROM encounter_columns LEFT JOIN compared USING (column_no)
WHERE column_name <> 'encounter_id' GROUP BY column_name
