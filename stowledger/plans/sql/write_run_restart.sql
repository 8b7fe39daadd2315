-- The inventory after an attempt that did not commit and two that did, on the days that follow.
-- uses: sized_filesets, snapshot_violations
WITH written AS (
    SELECT unnest([2, 3]) AS attempt, fresh.fileset_id, fresh.total_bytes,
           CASE WHEN stored.fileset_id IS NULL THEN TIMESTAMP '2025-01-02' ELSE first_seen_at END AS first_seen_at,
           unnest([TIMESTAMP '2025-01-02', TIMESTAMP '2025-01-03']) AS last_seen_at, NULL::TIMESTAMP AS deleted_at
    FROM sized_filesets fresh
    LEFT JOIN fileset_inventory stored ON stored.fileset_id = fresh.fileset_id
    WHERE NOT EXISTS (FROM snapshot_violations)
), original AS (
    SELECT unnest([1, 2, 3]) AS attempt, fileset_id, total_bytes, first_seen_at, last_seen_at, deleted_at
    FROM fileset_inventory
)
FROM written
UNION ALL
FROM original ANTI JOIN written USING (attempt, fileset_id)
