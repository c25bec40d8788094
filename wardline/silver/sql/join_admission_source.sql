SELECT encounter_id, admission_source_id, description AS admission_source_desc
FROM bronze LEFT JOIN lookup_entries
    ON id_column = 'admission_source_id' AND lookup_id IS NOT DISTINCT FROM admission_source_id
