-- The inventory after departed filesets have been marked on 2025-01-01.
SELECT fileset_id, total_bytes, first_seen_at, last_seen_at,
       CASE WHEN marked_now THEN TIMESTAMP '2025-01-01' ELSE deleted_at END AS deleted_at, marked_now
FROM (
    SELECT *, deleted_at IS NULL AND fileset_id NOT IN (SELECT id FROM fileset) AND EXISTS (FROM fileset) AS marked_now
    FROM fileset_inventory
)
