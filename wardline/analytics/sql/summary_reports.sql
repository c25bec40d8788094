-- with summarised as described
SELECT * FROM summary_cells
