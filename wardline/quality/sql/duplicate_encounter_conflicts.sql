WITH repeated AS (
    SELECT encounter_id, count(*) AS n_rows, list(DISTINCT record) AS versions
    FROM (SELECT encounter_id, list_value(*COLUMNS(*)) AS record FROM bronze WHERE encounter_id IS NOT NULL)
    GROUP BY encounter_id HAVING count(*) > 1
)
SELECT encounter_id, n_rows, len(versions) AS n_versions,
       coalesce(string_agg(column_name, '|' ORDER BY column_no) FILTER (
           len([v FOR v IN versions IF v[column_no] IS DISTINCT FROM versions[1][column_no]]) > 0
       ), '') AS differing_columns
FROM repeated JOIN encounter_columns ON true
GROUP BY ALL
