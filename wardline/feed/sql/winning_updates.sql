-- Each fed encounter's winning message, with the encounter's number of distinct messages.
SELECT * EXCLUDE (received_at, updated_at, received_on), count(*) OVER (PARTITION BY encounter_id) AS n_updates
FROM distinct_updates WHERE encounter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, update_id DESC) = 1
