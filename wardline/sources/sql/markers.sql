-- The text that stands for a missing value in lookups, and in encounter records.
SELECT in_lookups, list_append(in_lookups, '?') AS in_records
FROM (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS in_lookups
)
