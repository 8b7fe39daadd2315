-- The places that differ between the stored and the present locations.
-- uses: stored_lists, fileset_locations
WITH old AS (SELECT fileset_id, unnest(places, recursive := true) FROM stored_lists),
old_places AS (SELECT fileset_id, project_id, dataset_id FROM old),
new_places AS (SELECT fileset_id, project_id, dataset_id FROM fileset_locations),
outdated AS (SELECT fileset_id, project_id, dataset_id FROM (FROM old EXCEPT FROM fileset_locations))
FROM (
    SELECT *, 'added' AS change FROM (FROM new_places EXCEPT FROM old_places)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_places EXCEPT FROM new_places)
    UNION ALL
    SELECT *, 'renamed' FROM (FROM outdated INTERSECT FROM new_places)
)
WHERE fileset_id IN (SELECT id FROM fileset INTERSECT SELECT fileset_id FROM fileset_inventory)
