SELECT * FROM bronze ANTI JOIN winning_updates USING (encounter_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, n_updates) FROM winning_updates
