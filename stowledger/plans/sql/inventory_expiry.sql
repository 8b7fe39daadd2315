-- The versions left after a write run, a soft deletion and a purge; or the first alone, if the run is refused.
-- uses: write_run, snapshot_violations
WITH gate AS (
    SELECT EXISTS (FROM fileset) AND NOT EXISTS (FROM snapshot_violations) AS passed
), marked AS (
    SELECT fileset_id, total_bytes, source_files, first_seen_at, last_seen_at,
           CASE WHEN deleted_at IS NULL AND fileset_id NOT IN (SELECT id FROM fileset) THEN TIMESTAMP '2025-01-01'
                ELSE deleted_at END AS deleted_at
    FROM write_run WHERE (SELECT passed FROM gate)
)
SELECT 3 AS version, * FROM marked
UNION ALL
SELECT 4, * FROM marked WHERE deleted_at IS NULL OR deleted_at >= TIMESTAMP '2024-01-01'
UNION ALL
SELECT 1, fileset_id, total_bytes, source_files, first_seen_at, last_seen_at, deleted_at
FROM fileset_inventory WHERE NOT (SELECT passed FROM gate)
