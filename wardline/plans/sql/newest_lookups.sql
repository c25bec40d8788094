-- The newest mapping file's entries, with each block named by its position.
SELECT ['admission_type_id', 'discharge_disposition_id', 'admission_source_id'][block_no] AS id_column,
       lookup_id, description
FROM lookup_blocks WHERE release_id = (SELECT max(release_id) FROM mapping_files)
