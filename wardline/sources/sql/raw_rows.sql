-- The loadable lines under the encounter columns, with markers still in place.
WITH cells AS (
    SELECT file_id, line_no, name, fields[list_position(names, name)] AS value
    FROM split_lines JOIN file_headers USING (file_id), unnest(list_distinct(names)) AS header(name)
    WHERE NOT is_header AND len(fields) BETWEEN 1 AND len(names)
)
PIVOT cells ON name IN (
    'encounter_id', 'patient_nbr', 'race', 'gender', 'age', 'weight', 'admission_type_id',
    'discharge_disposition_id', 'admission_source_id', 'time_in_hospital', 'payer_code',
    'medical_specialty', 'num_lab_procedures', 'num_procedures', 'num_medications', 'number_outpatient',
    'number_emergency', 'number_inpatient', 'diag_1', 'diag_2', 'diag_3', 'number_diagnoses',
    'max_glu_serum', 'a1cresult', 'metformin', 'repaglinide', 'nateglinide', 'chlorpropamide',
    'glimepiride', 'acetohexamide', 'glipizide', 'glyburide', 'tolbutamide', 'pioglitazone',
    'rosiglitazone', 'acarbose', 'miglitol', 'troglitazone', 'tolazamide', 'examide', 'citoglipton',
    'insulin', 'glyburide_metformin', 'glipizide_metformin', 'glimepiride_pioglitazone',
    'metformin_rosiglitazone', 'metformin_pioglitazone', 'change', 'diabetesmed', 'readmitted'
) USING first(value) GROUP BY file_id, line_no
