-- Every field of the loadable lines under its header name, with markers and missing fields as nulls.
SELECT file_id, line_no, name,
       CASE WHEN NOT list_contains(in_records, fields[list_position(names, name)])
            THEN fields[list_position(names, name)] END AS value
FROM split_lines JOIN file_headers USING (file_id) JOIN markers ON true, unnest(list_distinct(names)) AS header(name)
WHERE NOT is_header AND len(fields) BETWEEN 1 AND len(names)
