WITH compared AS (
    SELECT file_id, list_filter(names, lambda name, place: list_position(names, name) = place) AS found,
           (SELECT list(column_name ORDER BY column_no) FROM encounter_columns) AS expected
    FROM file_headers
)
SELECT file_id,
       coalesce(array_to_string([n FOR n IN expected IF n NOT IN found], '|'), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN found IF n NOT IN expected], '|'), '') AS unknown_columns,
       [n FOR n IN found IF n IN expected] <> [n FOR n IN expected IF n IN found] AS reordered,
       list_has_all(found, ['diag_1', 'gender', 'race', 'readmitted', 'admission_type_id',
                            'discharge_disposition_id', 'admission_source_id']) AS silver_ready,
       silver_ready AND list_has_all(found, ['encounter_id', 'patient_nbr', 'time_in_hospital',
                                             'num_medications', 'age', 'insulin']) AS summary_ready
FROM compared
