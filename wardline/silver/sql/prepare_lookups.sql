SELECT e.*, coalesce(n_encounters, 0) AS n_encounters
FROM lookup_entries e
LEFT JOIN id_usage u ON e.id_column = u.id_column AND e.lookup_id IS NOT DISTINCT FROM u.lookup_id
