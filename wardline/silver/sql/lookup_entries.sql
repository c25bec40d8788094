-- The three lookups as one table, with markers as nulls.
SELECT id_column, if(list_contains(in_lookups, id), NULL, id) AS lookup_id,
       if(list_contains(in_lookups, text), NULL, text) AS description
FROM (
    SELECT 'admission_type_id', * FROM admission_types
    UNION ALL SELECT 'discharge_disposition_id', * FROM discharge_dispositions
    UNION ALL SELECT 'admission_source_id', * FROM admission_sources
) AS entries(id_column, id, text) JOIN markers ON true
