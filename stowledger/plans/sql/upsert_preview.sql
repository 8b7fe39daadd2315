-- What an upsert would do to each row.
-- uses: fileset_snapshot, stored_lists
WITH old AS (
    SELECT fileset_inventory.* REPLACE (
        CASE WHEN files IS NOT NULL
             THEN to_json(from_json(source_files, '[{"name": "JSON", "client_path": "JSON"}]'))::VARCHAR
        END AS source_files,
        CASE WHEN places IS NOT NULL
             THEN to_json(from_json(locations, '[{"project_id": "JSON", "project_name": "JSON",
                                                  "dataset_id": "JSON", "dataset_name": "JSON"}]'))::VARCHAR
        END AS locations)
    FROM fileset_inventory JOIN stored_lists USING (fileset_id)
), compared AS (
    SELECT fileset_id, deleted_at, new.total_bytes - coalesce(old.total_bytes, 0) AS bytes_change, concat_ws(',',
        CASE WHEN old.owner_id IS DISTINCT FROM new.owner_id THEN 'owner_id' END,
        CASE WHEN old.username IS DISTINCT FROM new.username THEN 'username' END,
        CASE WHEN old.firstname IS DISTINCT FROM new.firstname THEN 'firstname' END,
        CASE WHEN old.lastname IS DISTINCT FROM new.lastname THEN 'lastname' END,
        CASE WHEN old.group_id IS DISTINCT FROM new.group_id THEN 'group_id' END,
        CASE WHEN old.group_name IS DISTINCT FROM new.group_name THEN 'group_name' END,
        CASE WHEN old.imported_at IS DISTINCT FROM new.imported_at THEN 'imported_at' END,
        CASE WHEN old.source_file_count IS DISTINCT FROM new.source_file_count THEN 'source_file_count' END,
        CASE WHEN old.image_count IS DISTINCT FROM new.image_count THEN 'image_count' END,
        CASE WHEN old.uncontained_image_count IS DISTINCT FROM new.uncontained_image_count
             THEN 'uncontained_image_count' END,
        CASE WHEN old.total_bytes IS DISTINCT FROM new.total_bytes THEN 'total_bytes' END,
        CASE WHEN old.source_files IS DISTINCT FROM new.source_files THEN 'source_files' END,
        CASE WHEN old.locations IS DISTINCT FROM new.locations THEN 'locations' END) AS changed_columns
    FROM old JOIN fileset_snapshot new USING (fileset_id)
)
SELECT fileset_id,
       CASE WHEN deleted_at IS NOT NULL THEN 'revive' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END
           AS action,
       changed_columns, bytes_change
FROM compared
UNION ALL
SELECT fileset_id, 'insert', NULL, total_bytes FROM fileset_snapshot ANTI JOIN old USING (fileset_id)
UNION ALL
SELECT fileset_id, 'retain', NULL, 0 FROM old ANTI JOIN fileset_snapshot USING (fileset_id)
