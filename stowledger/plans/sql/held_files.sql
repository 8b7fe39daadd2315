-- The file members of the filesets that exist.
-- uses: file_members
SELECT * FROM file_members WHERE fileset_id IN (SELECT id FROM fileset)
