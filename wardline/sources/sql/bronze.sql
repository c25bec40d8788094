-- The archive with markers as nulls.
SELECT CASE WHEN NOT list_contains(in_records, COLUMNS(e.*)) THEN COLUMNS(e.*) END
FROM encounters e JOIN markers ON true
