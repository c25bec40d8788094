-- with bronze as all_records
WITH messages AS (
    SELECT date_trunc('week', received_on)::DATE AS week_start, update_id, changed_at, encounter_id
    FROM distinct_updates
), weeks AS (
    SELECT week_start, count(*) AS n_updates, count(*) - count(encounter_id) AS n_without_id FROM messages GROUP BY ALL
), winners AS (
    SELECT DISTINCT ON (w.week_start, encounter_id) w.week_start, encounter_id, update_id, m.week_start AS won_in,
           min(m.week_start) OVER (PARTITION BY encounter_id) AS first_fed_in
    FROM weeks w JOIN messages m ON m.week_start <= w.week_start AND encounter_id IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC
), outcomes AS (
    SELECT week_start,
           CASE WHEN won_in < week_start THEN 'stale'
                WHEN first_fed_in < week_start
                  OR encounter_id IN (SELECT encounter_id FROM bronze WHERE update_id IS NULL)
                THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM winners SEMI JOIN messages USING (week_start, encounter_id)
), versions AS (
    SELECT update_id, encounter_id, readmitted_30d_flag,
           admission_type_desc || discharge_disposition_desc || admission_source_desc AS descriptions
    FROM described
), states AS (
    SELECT week_start, versions.* FROM winners JOIN versions USING (update_id)
    UNION ALL
    SELECT week_start, versions.* FROM weeks JOIN versions ON update_id IS NULL
    ANTI JOIN winners USING (week_start, encounter_id)
)
SELECT week_start, n_updates, n_without_id,
       count(*) FILTER (outcome = 'inserted') AS n_inserted, count(*) FILTER (outcome = 'replaced') AS n_replaced,
       count(*) FILTER (outcome = 'stale') AS n_stale, count(*) FILTER (outcome = 'row') AS silver_rows,
       count(descriptions) AS n_fully_described, count(*) FILTER (readmitted_30d_flag = 1) AS n_readmitted_30d
FROM weeks LEFT JOIN (FROM outcomes UNION ALL BY NAME SELECT *, 'row' AS outcome FROM states) USING (week_start)
GROUP BY ALL
