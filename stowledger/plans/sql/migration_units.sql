-- The connected parts of the whole catalog, by passing the lowest fileset id along every edge.
-- uses: held_files
WITH RECURSIVE links(a, b) AS (
    SELECT 'fileset ' || fileset_id, 'file ' || originalfile_id FROM held_files
    UNION SELECT 'fileset ' || origin.id, 'image ' || image.id
          FROM image JOIN fileset origin ON origin.id = image.fileset
    UNION SELECT 'dataset ' || parent, 'image ' || child
          FROM datasetimagelink JOIN dataset ON dataset.id = parent JOIN image ON image.id = child
    UNION SELECT 'project ' || parent, 'dataset ' || child
          FROM projectdatasetlink JOIN project ON project.id = parent JOIN dataset ON dataset.id = child
), edges AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
labels(node, unit_id) USING KEY (node) AS (
    SELECT 'fileset ' || id, id FROM fileset
    UNION ALL
    SELECT b, min(labels.unit_id)
    FROM labels JOIN edges ON a = labels.node LEFT JOIN recurring.labels known ON known.node = b
    WHERE known.node IS NULL OR labels.unit_id < known.unit_id
    GROUP BY b
)
SELECT unit_id, count(*) FILTER (node ^@ 'fileset ') AS filesets, count(*) FILTER (node ^@ 'file ') AS files,
       count(*) FILTER (node ^@ 'image ') AS images, count(*) FILTER (node ^@ 'dataset ') AS datasets,
       count(*) FILTER (node ^@ 'project ') AS projects, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM labels LEFT JOIN originalfile ON node = 'file ' || id
GROUP BY unit_id
