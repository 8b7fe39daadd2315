-- The inventory after every valid snapshot row has been upserted.
-- uses: upserted_rows, snapshot_violations
WITH written AS (FROM upserted_rows ANTI JOIN snapshot_violations USING (fileset_id))
FROM written
UNION ALL
FROM fileset_inventory ANTI JOIN written USING (fileset_id)
