SELECT encounter_id, admission_type_id, description AS admission_type_desc
FROM bronze LEFT JOIN lookup_entries
    ON id_column = 'admission_type_id' AND lookup_id IS NOT DISTINCT FROM admission_type_id
