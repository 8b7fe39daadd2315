-- The datasets and projects that lead to no image.
WITH filled AS (SELECT parent AS id FROM datasetimagelink
                JOIN image ON image.id = child JOIN dataset ON dataset.id = parent)
SELECT 'dataset' AS kind, id AS container_id, name,
       CASE WHEN id IN (SELECT parent FROM datasetimagelink) THEN 'broken_links' ELSE 'no_links' END AS reason
FROM dataset ANTI JOIN filled USING (id)
UNION ALL
SELECT 'project', id, name,
       CASE WHEN id IN (SELECT parent FROM projectdatasetlink JOIN dataset ON dataset.id = child)
                THEN 'only_empty_datasets'
            WHEN id IN (SELECT parent FROM projectdatasetlink) THEN 'broken_links'
            ELSE 'no_links' END
FROM project ANTI JOIN (SELECT parent AS id FROM projectdatasetlink JOIN filled ON filled.id = child) USING (id)
