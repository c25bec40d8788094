SELECT column_name, column_no, coalesce(n_null, 0) AS missing_count, n_null / n_rows AS missing_pct
FROM encounter_columns LEFT JOIN (
    SELECT column_name, count(*) - count(value) AS n_null, count(*) AS n_rows FROM bronze_cells GROUP BY ALL
) USING (column_name)
