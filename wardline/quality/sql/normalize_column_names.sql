SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(source_names) AS source_name,
           unnest(names) AS column_name
    FROM file_headers
)
