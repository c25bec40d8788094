WITH weeks AS (
    SELECT DISTINCT date_trunc('week', received_on)::DATE AS week_start FROM updates
), winners AS (
    SELECT DISTINCT ON (week_start, encounter_id) week_start, encounter_id, age, readmitted
    FROM weeks JOIN updates ON received_on < week_start + 7 AND encounter_id IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC
), states AS (
    SELECT week_start, age, readmitted FROM winners
    UNION ALL
    SELECT week_start, age, readmitted FROM weeks JOIN bronze ON true ANTI JOIN winners USING (week_start, encounter_id)
)
SELECT week_start, age, count(*) AS n_encounters,
       avg(coalesce(upper(readmitted) NOT SIMILAR TO '[\s\v\x85\pZ]*NO[\s\v\x85\pZ]*', true)::INT) AS readmission_rate
FROM states GROUP BY week_start, age
