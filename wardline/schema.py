"""Encounter column groups and input table schemas."""

# Diabetes drug columns, in schema order.
DRUG_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# Columns that hold integer counts.
COUNT_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)

DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")
LAB_COLUMNS = ("a1cresult", "max_glu_serum")
LOOKUP_ID_COLUMNS = (
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
)
ID_COLUMNS = ("encounter_id", "patient_nbr", *LOOKUP_ID_COLUMNS)

# The 50 columns of an encounter record, in schema order.
ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    "race",
    "gender",
    "age",
    "weight",
    *LOOKUP_ID_COLUMNS,
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    *DIAGNOSIS_COLUMNS,
    "number_diagnoses",
    "max_glu_serum",
    "a1cresult",
    *DRUG_COLUMNS,
    "change",
    "diabetesmed",
    "readmitted",
)

# Columns required to build silver and the summary reports, respectively.
SILVER_REQUIRED_COLUMNS = ("diag_1", "gender", "race", "readmitted", *LOOKUP_ID_COLUMNS)
SUMMARY_REQUIRED_COLUMNS = (
    *SILVER_REQUIRED_COLUMNS,
    "encounter_id",
    "patient_nbr",
    "time_in_hospital",
    "num_medications",
    "age",
    "insulin",
)

ENCOUNTER_SCHEMA = ", ".join(f"{name} string" for name in ENCOUNTER_COLUMNS)
FEED_SCHEMA = (
    f"update_id bigint, received_at timestamp, updated_at timestamp, {ENCOUNTER_SCHEMA}"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
MAPPING_FILES_SCHEMA = "release_id bigint, released_at timestamp, file_text string"
DIAGNOSIS_RANGES_SCHEMA = "range_id bigint, code_kind string, low_code int, high_code int, chapter string, category string"
