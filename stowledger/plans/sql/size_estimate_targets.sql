-- The files whose size is to be estimated, with their true size and the median size of the files to learn from.
SELECT id AS originalfile_id, if(size > 0, 'held_out', 'missing') AS role, size,
       (SELECT median(size) FROM originalfile WHERE size > 0 AND id % 10 <> 0) AS median_size
FROM originalfile
WHERE size IS NULL OR size < 0 OR (size > 0 AND id % 10 = 0)
