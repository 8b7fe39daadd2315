-- Each fileset id's datasets under their existing projects, and under none where a link is absent or broken.
-- uses: fileset_datasets
SELECT fileset_id, project.id AS project_id, project.name AS project_name, dataset_id, dataset_name
FROM fileset_datasets
JOIN projectdatasetlink link ON link.child = dataset_id
JOIN project ON project.id = link.parent
UNION
SELECT fileset_id, NULL, NULL, dataset_id, dataset_name
FROM fileset_datasets
WHERE NOT EXISTS (FROM projectdatasetlink WHERE child = dataset_id)
   OR dataset_id IN (SELECT child FROM projectdatasetlink ANTI JOIN project ON project.id = parent)
