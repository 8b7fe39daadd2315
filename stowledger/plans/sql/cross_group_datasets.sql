-- The datasets with images of several groups.
WITH members AS (
    SELECT DISTINCT dataset.id AS dataset_id, dataset.name AS dataset_name, image.id AS image_id, group_id, owner_id
    FROM dataset
    JOIN datasetimagelink ON parent = dataset.id
    JOIN image ON image.id = child
    JOIN fileset origin ON origin.id = image.fileset AND group_id IS NOT NULL
)
SELECT dataset_id, dataset_name, count(DISTINCT group_id) AS group_count, count(DISTINCT owner_id) AS owner_count,
       count(*) AS images, first(group_id ORDER BY of_group DESC, group_id) AS main_group_id,
       count(*) - max(of_group) AS foreign_images
FROM (SELECT *, count(*) OVER (PARTITION BY dataset_id, group_id) AS of_group FROM members)
GROUP BY dataset_id, dataset_name
HAVING group_count > 1
