WITH RECURSIVE links AS (
    SELECT DISTINCT a.patient_nbr, b.patient_nbr AS other
    FROM bronze a JOIN bronze b ON a.encounter_id = b.encounter_id AND a.patient_nbr <> b.patient_nbr
), reached AS (
    SELECT patient_nbr, patient_nbr AS other FROM links
    UNION
    SELECT r.patient_nbr, l.other FROM reached r JOIN links l ON r.other = l.patient_nbr
)
SELECT patient_nbr, first(other ORDER BY length(other), other) AS group_id, count(DISTINCT other) AS group_size
FROM reached GROUP BY patient_nbr
