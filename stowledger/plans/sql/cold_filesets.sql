-- The filesets none of whose neighbours was imported in 2023 or later.
-- uses: sized_filesets, fileset_datasets
WITH neighbours AS (
    SELECT mine.fileset_id, theirs.fileset_id AS neighbour_id
    FROM fileset_datasets mine JOIN fileset_datasets theirs USING (dataset_id)
    UNION ALL
    SELECT id, id FROM fileset
)
SELECT own.fileset_id, own.group_id, own.imported_at, max(other.imported_at) AS last_activity_at, own.total_bytes
FROM sized_filesets own
JOIN neighbours USING (fileset_id)
JOIN sized_filesets other ON other.fileset_id = neighbour_id
WHERE own.imported_at IS NOT NULL
GROUP BY ALL
HAVING last_activity_at < TIMESTAMP '2023-01-01'
