-- The bytes that each dataset reaches, and those that its deletion would free.
-- uses: held_files, fileset_datasets
WITH owners AS (
    SELECT image.fileset AS fileset_id, min(link.parent) AS owner
    FROM image
    LEFT JOIN (FROM datasetimagelink SEMI JOIN dataset ON dataset.id = parent) link ON link.child = image.id
    GROUP BY ALL
    HAVING count(link.parent) = count(*) AND count(DISTINCT link.parent) = 1
), reach AS (
    FROM fileset_datasets LEFT JOIN owners USING (fileset_id) WHERE fileset_id IN (SELECT id FROM fileset)
), reached AS (
    SELECT DISTINCT dataset_id, originalfile_id, greatest(size_bytes, 0) AS bytes
    FROM reach JOIN held_files USING (fileset_id)
), freed AS (
    SELECT originalfile_id, greatest(size_bytes, 0) AS bytes, min(owner) AS dataset_id
    FROM held_files LEFT JOIN owners USING (fileset_id)
    GROUP BY ALL
    HAVING count(owner) = count(*) AND count(DISTINCT owner) = 1
)
SELECT id AS dataset_id,
       (SELECT count(*) FROM reach WHERE reach.dataset_id = id) AS filesets,
       (SELECT count(*) FROM reach WHERE owner = id) AS owned_filesets,
       (SELECT coalesce(sum(bytes), 0) FROM reached WHERE reached.dataset_id = id)::BIGINT AS reachable_bytes,
       (SELECT coalesce(sum(bytes), 0) FROM freed WHERE freed.dataset_id = id)::BIGINT AS reclaimable_bytes
FROM dataset
