WITH changes AS (
    SELECT * EXCLUDE (record) FROM (
        SELECT *, list_value(*COLUMNS(* EXCLUDE (update_id, received_at, updated_at, changed_at, received_on)))
                      AS record
        FROM distinct_updates WHERE encounter_id IS NOT NULL
    )
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY encounter_id ORDER BY changed_at, update_id)
)
SELECT row_number() OVER in_order AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
       * EXCLUDE (received_at, updated_at, changed_at, received_on)
FROM changes WINDOW in_order AS (PARTITION BY encounter_id ORDER BY changed_at, update_id)
