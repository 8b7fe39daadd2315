-- The inventory after a run that writes only the filesets it does not hold as active.
-- uses: upserted_rows, snapshot_violations
WITH due AS (FROM upserted_rows ANTI JOIN (FROM fileset_inventory WHERE deleted_at IS NULL) USING (fileset_id)),
written AS (FROM due WHERE NOT EXISTS (FROM snapshot_violations SEMI JOIN due USING (fileset_id)))
FROM written
UNION ALL
FROM fileset_inventory ANTI JOIN written USING (fileset_id)
