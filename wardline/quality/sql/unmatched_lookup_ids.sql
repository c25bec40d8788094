SELECT u.id_column, u.lookup_id,
       CASE WHEN count(e.id_column) = 0 THEN 'unmatched' WHEN count(e.id_column) > 1 THEN 'repeated'
            WHEN count(description) = 0 THEN 'no_description' END AS problem,
       count(e.id_column) AS n_lookup_rows, n_encounters
FROM id_usage u
LEFT JOIN lookup_entries e ON e.id_column = u.id_column AND e.lookup_id IS NOT DISTINCT FROM u.lookup_id
GROUP BY u.id_column, u.lookup_id, n_encounters
HAVING problem IS NOT NULL
