-- The names and paths whose count differs between the stored and the present file list.
-- uses: inventory_files, file_members
SELECT *, CASE WHEN current_count > stored_count THEN 'added' ELSE 'removed' END AS change
FROM (
    SELECT fileset_id, name, client_path, count(position) AS stored_count, count(originalfile_id) AS current_count
    FROM (FROM inventory_files UNION ALL BY NAME SELECT *, original_name AS name FROM file_members)
    WHERE fileset_id IN (SELECT id FROM fileset INTERSECT SELECT fileset_id FROM fileset_inventory)
    GROUP BY ALL
)
WHERE stored_count <> current_count
