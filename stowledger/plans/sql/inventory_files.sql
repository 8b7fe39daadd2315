-- The elements of the stored file lists.
-- uses: stored_lists
SELECT fileset_id, generate_subscripts(files, 1)::INTEGER AS position, unnest(files, recursive := true),
       deleted_at IS NULL AS active
FROM stored_lists JOIN fileset_inventory USING (fileset_id)
