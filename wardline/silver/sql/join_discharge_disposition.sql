SELECT encounter_id, discharge_disposition_id, description AS discharge_disposition_desc
FROM bronze LEFT JOIN lookup_entries
    ON id_column = 'discharge_disposition_id' AND lookup_id IS NOT DISTINCT FROM discharge_disposition_id
