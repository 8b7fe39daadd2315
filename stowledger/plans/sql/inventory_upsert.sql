-- The inventory after an upsert without validation.
-- uses: upserted_rows
FROM upserted_rows
UNION ALL
FROM fileset_inventory ANTI JOIN upserted_rows USING (fileset_id)
