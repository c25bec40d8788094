WITH lines AS (
    SELECT release_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT release_id, regexp_split_to_array(file_text, '\r\n|\r|\n') AS texts FROM mapping_files)
), runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY release_id ORDER BY line_no) AS run,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(ltrim(line, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines WHERE regexp_replace(line, '[\s\v\x85\pZ]', '', 'g') NOT IN ('', ',')
)
SELECT release_id,
       dense_rank() OVER (PARTITION BY release_id ORDER BY run)::INT AS block_no,
       (row_number() OVER block - 1)::INT AS row_no,
       first(fields[1]) OVER block AS id_column,
       if(list_contains(in_lookups, fields[1]), NULL, fields[1]) AS lookup_id,
       if(list_contains(in_lookups, fields[2]), NULL, fields[2]) AS description
FROM runs JOIN markers ON true
WINDOW block AS (PARTITION BY release_id, run ORDER BY line_no)
QUALIFY row_no > 0
