-- The missing values and distinct encounter ids that each raw file brings into bronze.
SELECT file_id, coalesce(sum(n_null), 0)::BIGINT AS missing_values,
       count(DISTINCT encounter_id) AS n_encounter_ids
FROM file_headers LEFT JOIN (
    SELECT file_id, encounter_id, 50 - list_count(list_value(*COLUMNS(* EXCLUDE (file_id, line_no)))) AS n_null
    FROM bronze_ingest
) USING (file_id)
GROUP BY file_id
