WITH layouts(stored_as, report, labels, figures) AS (
    VALUES ('summary_overall_metrics', 'overall_summary', [],
            ['n_encounters', 'n_unique_patients', 'mean_length_of_stay_days', 'median_length_of_stay_days',
             'mean_num_medications', 'readmission_rate_any', 'readmission_rate_30d']),
           ('readmission_by_age', 'readmission_by_age', ['age'], ['n_encounters', 'readmission_rate']),
           ('readmission_by_insulin', 'readmission_by_insulin', ['insulin'], ['n_encounters', 'readmission_rate']),
           ('race_gender_summary', 'race_gender_summary', ['race', 'gender'],
            ['n_encounters', 'mean_los_days', 'readmission_rate'])
), listed AS (
    SELECT *, unnest(labels || figures) AS column_name FROM layouts
), cells AS (
    SELECT l.*, row_no, if(column_name IN figures, metric_value, NULL) AS number,
           [group_1, group_2][list_position(labels, column_name)] AS label
    FROM listed l LEFT JOIN summary_cells c
        ON stored_as = c.report AND metric = if(column_name IN figures, column_name, 'n_encounters')
)
SELECT report, column_name, list_position(labels || figures, column_name) AS column_no,
       CASE WHEN count(number) = 0 THEN 'text' WHEN column_name ^@ 'n_' THEN 'integer' ELSE 'float' END AS value_kind,
       count(row_no) AS n_rows, count(row_no) - count(number) - count(label) AS n_null, sum(number) AS total
FROM cells GROUP BY report, column_name, column_no
