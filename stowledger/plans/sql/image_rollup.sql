-- Each fileset id's images, and those that no link contains.
SELECT image.fileset AS fileset_id, count(DISTINCT image.id) AS image_count,
       count(CASE WHEN link.child IS NULL THEN 1 END) AS uncontained_image_count
FROM image
LEFT JOIN datasetimagelink link ON link.child = image.id
WHERE image.fileset IS NOT NULL
GROUP BY ALL
