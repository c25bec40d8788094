-- The rows that the four summaries are taken over.
SELECT * FROM cleaned
