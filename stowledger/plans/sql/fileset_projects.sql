-- Each fileset with its bytes and each of its existing projects, or with null if it has none.
-- uses: sized_filesets, fileset_locations
SELECT DISTINCT fileset_id, total_bytes, project_id, project_name
FROM sized_filesets
LEFT JOIN (FROM fileset_locations WHERE project_id IS NOT NULL) USING (fileset_id)
