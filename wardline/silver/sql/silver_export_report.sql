SELECT count(*) AS "rows", 112::BIGINT AS "columns" FROM described
