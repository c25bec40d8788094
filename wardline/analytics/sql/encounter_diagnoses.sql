SELECT * FROM (
    SELECT encounter_id, patient_nbr, unnest([1, 2, 3]) AS diag_no,
           unnest([diag_1_clean, diag_2_clean, diag_3_clean]) AS diag_code,
           unnest([diag_1_group, diag_2_group, diag_3_group]) AS diag_group
    FROM cleaned
) WHERE diag_code IS NOT NULL
