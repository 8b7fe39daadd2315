-- The inventory rows that an upsert on 2025-01-01 writes.
-- uses: fileset_snapshot
SELECT fileset_snapshot.*,
       CASE WHEN stored.fileset_id IS NULL THEN TIMESTAMP '2025-01-01' ELSE stored.first_seen_at END AS first_seen_at,
       TIMESTAMP '2025-01-01' AS last_seen_at, NULL::TIMESTAMP AS deleted_at
FROM fileset_snapshot
LEFT JOIN fileset_inventory stored ON stored.fileset_id = fileset_snapshot.fileset_id
