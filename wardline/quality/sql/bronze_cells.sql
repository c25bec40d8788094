-- One row per cell of bronze.
SELECT column_name, value FROM bronze UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
