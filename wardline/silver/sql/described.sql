-- Cleaned rows with the three descriptions, multiplied by repeated lookup ids.
SELECT c.*, t.description AS admission_type_desc, d.description AS discharge_disposition_desc,
       s.description AS admission_source_desc
FROM cleaned c
LEFT JOIN lookup_entries t
       ON t.id_column = 'admission_type_id' AND t.lookup_id IS NOT DISTINCT FROM admission_type_id
LEFT JOIN lookup_entries d
       ON d.id_column = 'discharge_disposition_id' AND d.lookup_id IS NOT DISTINCT FROM discharge_disposition_id
LEFT JOIN lookup_entries s
       ON s.id_column = 'admission_source_id' AND s.lookup_id IS NOT DISTINCT FROM admission_source_id
