SELECT * EXCLUDE (record), count(*) OVER (PARTITION BY encounter_id) AS n_rows
FROM (SELECT *, list_value(*COLUMNS(*)) AS record FROM bronze WHERE encounter_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY list_count(record) DESC, record) = 1
