-- with bronze as loaded_encounters
-- with lookup_entries as newest_lookups
-- with summarised as described
SELECT 'ingest_main_csv' AS stage, 1 AS finished_in_attempt, count(*) AS n_rows FROM bronze
UNION ALL SELECT 'ingest_lookup_csv', 1, count(*) FROM lookup_entries
UNION ALL SELECT 'run_validation', 1, count(*) FROM bronze
UNION ALL SELECT 'transform_to_silver', 2, count(*) FROM summarised
UNION ALL SELECT 'generate_summaries', 2, count(DISTINCT (report, row_no)) FROM summary_cells
