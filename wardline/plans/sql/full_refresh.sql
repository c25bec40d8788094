-- with bronze as loaded_encounters
-- with lookup_entries as newest_lookups
-- with summarised as described
SELECT *
FROM (SELECT coalesce(sum(COLUMNS('^rows_')), 0)::BIGINT FROM ingestion_report)
JOIN duplicate_rows ON true
JOIN duplicate_keys ON true
JOIN (SELECT count(*) AS n_fully_described FROM summarised WHERE COLUMNS('_desc$') IS NOT NULL) ON true
JOIN overall_summary ON true
