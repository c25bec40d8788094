-- The encounter columns with their positions.
SELECT column_name, row_number() OVER ()::INT AS column_no FROM (DESCRIBE encounters)
