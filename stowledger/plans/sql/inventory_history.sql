-- The inventory as first versions, with the catalog merged in on 2025-01-01.
-- uses: sized_filesets
WITH fresh AS (
    SELECT fileset_id, owner_id, group_id, total_bytes FROM sized_filesets
    EXCEPT
    SELECT fileset_id, owner_id, group_id, total_bytes FROM fileset_inventory WHERE deleted_at IS NULL
)
SELECT fileset_id, 1 AS version, owner_id, group_id, total_bytes, first_seen_at AS valid_from,
       coalesce(deleted_at, CASE WHEN fileset_id IN (SELECT fileset_id FROM fresh) THEN TIMESTAMP '2025-01-01' END)
           AS valid_to
FROM fileset_inventory
UNION ALL
SELECT fileset_id, CASE WHEN fileset_id IN (SELECT fileset_id FROM fileset_inventory) THEN 2 ELSE 1 END,
       owner_id, group_id, total_bytes, TIMESTAMP '2025-01-01', NULL
FROM fresh
