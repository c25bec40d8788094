-- The feed with markers as nulls, and with each message's change time and UTC day of receipt.
SELECT update_id, received_at, updated_at,
       coalesce(updated_at, received_at) AS changed_at,
       make_timestamp(epoch_us(received_at))::DATE AS received_on,
       CASE WHEN NOT list_contains(in_records, COLUMNS(u.* EXCLUDE (update_id, received_at, updated_at)))
            THEN COLUMNS(u.* EXCLUDE (update_id, received_at, updated_at)) END
FROM encounter_updates u JOIN markers ON true
