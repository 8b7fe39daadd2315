-- The existing datasets in which each fileset id has an image.
SELECT image.fileset AS fileset_id, dataset.id AS dataset_id, dataset.name AS dataset_name
FROM dataset
JOIN datasetimagelink link ON link.parent = dataset.id
JOIN image ON image.id = link.child AND image.fileset IS NOT NULL
GROUP BY ALL
