WITH entries AS (
    SELECT DISTINCT ON (release_id, id_column, lookup_id) release_id, id_column, lookup_id, description
    FROM lookup_blocks WHERE lookup_id IS NOT NULL ORDER BY block_no, row_no
), before AS (
    SELECT next_id AS release_id, id_column, lookup_id, description
    FROM entries JOIN (
        SELECT release_id, lead(release_id) OVER (ORDER BY release_id) AS next_id FROM mapping_files
    ) USING (release_id)
), changes AS (
    SELECT release_id, id_column, lookup_id,
           CASE WHEN before.lookup_id IS NULL THEN 'added' WHEN entries.lookup_id IS NULL THEN 'removed'
                WHEN before.description IS DISTINCT FROM entries.description THEN 'reworded' END AS change_kind,
           before.description AS old_description, entries.description AS new_description
    FROM before FULL JOIN entries USING (release_id, id_column, lookup_id)
)
SELECT changes.*, coalesce(n_encounters, 0) AS n_encounters
FROM changes LEFT JOIN id_usage USING (id_column, lookup_id)
WHERE change_kind IS NOT NULL AND release_id > (SELECT min(release_id) FROM mapping_files)
