-- Each file's header names as written and in snake case.
SELECT *, [lower(regexp_replace(name, '[ /-]', '_', 'g')) FOR name IN source_names] AS names
FROM (
    SELECT file_id, count(*) - 1 AS rows_in_file, coalesce(first(fields) FILTER (is_header), []) AS source_names
    FROM split_lines GROUP BY file_id
)
