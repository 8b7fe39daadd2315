-- The groups of filesets that shared files connect, by passing the lowest id along until nothing changes.
-- uses: held_files
WITH RECURSIVE edges AS (
    SELECT DISTINCT mine.fileset_id AS a, theirs.fileset_id AS b
    FROM held_files mine JOIN held_files theirs USING (originalfile_id)
), labels(fileset_id, component_id) USING KEY (fileset_id) AS (
    SELECT id, id FROM fileset
    UNION ALL
    SELECT b, min(labels.component_id)
    FROM labels JOIN edges ON a = labels.fileset_id JOIN recurring.labels known ON known.fileset_id = b
    WHERE labels.component_id < known.component_id
    GROUP BY b
), contents AS (
    SELECT component_id, count(*) AS files, sum(size_bytes) AS bytes
    FROM (SELECT DISTINCT component_id, originalfile_id, size_bytes FROM labels JOIN held_files USING (fileset_id))
    GROUP BY component_id
)
SELECT fileset_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_filesets,
       coalesce(files, 0) AS component_files, coalesce(bytes, 0)::BIGINT AS component_bytes
FROM labels LEFT JOIN contents USING (component_id)
