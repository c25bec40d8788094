-- The archive's rows and the feed's distinct messages as one table. The archive's have no update_id.
SELECT CASE WHEN NOT list_contains(in_records, COLUMNS(e.*)) THEN COLUMNS(e.*) END
FROM encounters e JOIN markers ON true
UNION ALL BY NAME
SELECT * FROM distinct_updates
