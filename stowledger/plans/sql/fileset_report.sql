-- The three report lines of each fileset.
-- uses: fileset_snapshot, file_members, fileset_locations
WITH files AS (
    SELECT fileset_id,
           string_agg(printf('{"name": %s, "client_path": %s}', coalesce(to_json(original_name)::VARCHAR, 'null'),
                             coalesce(to_json(client_path)::VARCHAR, 'null')), ', ' ORDER BY originalfile_id) AS text
    FROM file_members
    GROUP BY fileset_id
), places AS (
    SELECT fileset_id,
           string_agg(printf('{"dataset_id": %d, "project_id": %s, "dataset_name": %s, "project_name": %s}',
                             dataset_id, coalesce(project_id::VARCHAR, 'null'),
                             coalesce(to_json(dataset_name)::VARCHAR, 'null'),
                             coalesce(to_json(project_name)::VARCHAR, 'null')),
                      ', ' ORDER BY project_id NULLS LAST, dataset_id) AS text
    FROM fileset_locations
    GROUP BY fileset_id
)
SELECT fileset_id, row_number() OVER (ORDER BY fileset_id) AS position,
       printf('Fileset %d: %s / %s / %s MB / %d source file(s) / %d image(s) / %d uncontained',
              fileset_id, coalesce(username, 'None'), coalesce(group_name, 'None'),
              round_even(total_bytes::DECIMAL(19, 0) * 0.000001, 1)::DECIMAL(19, 1)::VARCHAR,
              source_file_count, image_count, uncontained_image_count) AS line,
       concat('  source_files: [', files.text, ']') AS source_files_line,
       concat('  locations: [', places.text, ']') AS locations_line
FROM fileset_snapshot
LEFT JOIN files USING (fileset_id)
LEFT JOIN places USING (fileset_id)
