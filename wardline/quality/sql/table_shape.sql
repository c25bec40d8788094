SELECT count(*) AS row_count, (SELECT count(*) FROM encounter_columns) AS column_count FROM bronze
