-- The control totals of an upsert.
WITH stored AS (
    SELECT deleted_at IS NULL AS active, fileset_id IN (SELECT id FROM fileset) AS present FROM fileset_inventory
)
SELECT *, inserted + refreshed + revived + retained_active AS active_after
FROM (
    SELECT count(*) AS existing_before,
           (SELECT count(*) FROM fileset ANTI JOIN fileset_inventory ON id = fileset_id) AS inserted,
           count(*) FILTER (present AND active) AS refreshed,
           count(*) FILTER (present AND NOT active) AS revived,
           count(*) FILTER (NOT present AND active) AS retained_active,
           count(*) FILTER (NOT present AND NOT active) AS retained_deleted
    FROM stored
)
