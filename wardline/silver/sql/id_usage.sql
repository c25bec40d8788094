-- The encounters that carry each lookup id.
SELECT id_column, lookup_id, count(*) AS n_encounters
FROM (SELECT admission_type_id, discharge_disposition_id, admission_source_id FROM bronze)
UNPIVOT INCLUDE NULLS (lookup_id FOR id_column IN (COLUMNS(*)))
GROUP BY ALL
