SELECT count(*) - count(DISTINCT [encounter_id]) AS duplicates_by_encounter_id FROM bronze
