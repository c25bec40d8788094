-- Every raw line with its unquoted fields, none if it is blank, and whether it is its file's header.
WITH placed AS (
    SELECT *, trim(line_text, ' ' || chr(9)) = '' AS is_blank,
           coalesce(line_no = min(line_no) FILTER (trim(line_text, ' ' || chr(9)) <> '')
                              OVER (PARTITION BY file_id), false) AS is_header
    FROM extract_lines
), unmarked AS (
    SELECT *, if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text FROM placed
)
SELECT file_id, line_no, line_text, is_header,
       if(is_blank, [], [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                         FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]) AS fields
FROM unmarked
