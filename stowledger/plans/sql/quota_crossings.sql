-- The import with which each owner first reached each level.
-- uses: sized_filesets
WITH running AS (
    SELECT owner_id, fileset_id, imported_at, row_number() OVER in_order AS import_number,
           (sum(total_bytes) OVER in_order)::BIGINT AS running_bytes
    FROM sized_filesets
    WHERE owner_id IS NOT NULL AND imported_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY owner_id ORDER BY imported_at, fileset_id)
)
SELECT DISTINCT ON (owner_id, quota_bytes) owner_id, quota_bytes, fileset_id, imported_at, import_number, running_bytes
FROM running
JOIN (VALUES (10000000000), (100000000000), (1000000000000)) levels(quota_bytes) ON running_bytes >= quota_bytes
ORDER BY import_number
