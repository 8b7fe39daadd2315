-- The filesets that projects and datasets do not fully reach.
-- uses: fileset_snapshot, fileset_locations
SELECT fileset_id, owner_id, group_id,
       CASE WHEN image_count = 0 THEN 'no_images'
            WHEN uncontained_image_count = image_count THEN 'all_uncontained'
            WHEN locations = '[]' THEN 'lost_dataset'
            WHEN uncontained_image_count > 0 THEN 'partly_uncontained'
            WHEN fileset_id NOT IN (SELECT fileset_id FROM fileset_locations WHERE project_id IS NOT NULL)
                THEN 'no_project' END AS reason,
       image_count, uncontained_image_count, total_bytes
FROM fileset_snapshot
WHERE reason IS NOT NULL
