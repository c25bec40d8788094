SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_filled, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
FROM encounter_columns LEFT JOIN (
    SELECT column_name, value, count(*) AS n FROM bronze_cells WHERE value IS NOT NULL GROUP BY ALL
) USING (column_name)
GROUP BY column_name
