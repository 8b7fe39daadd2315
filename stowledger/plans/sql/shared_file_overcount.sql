-- Each group's reported, distinct and exclusive bytes.
-- uses: held_files
WITH files AS (
    SELECT group_id, originalfile_id, coalesce(size_bytes, 0) AS bytes, count(originalfile_id) AS holders,
           count(*) OVER (PARTITION BY originalfile_id) AS groups
    FROM fileset LEFT JOIN held_files ON fileset_id = id
    GROUP BY group_id, originalfile_id, size_bytes
)
SELECT group_id, sum(holders)::BIGINT AS memberships, sum(holders * bytes)::BIGINT AS reported_bytes,
       count(originalfile_id) AS distinct_files, sum(bytes)::BIGINT AS distinct_bytes,
       sum(if(groups = 1, bytes, 0))::BIGINT AS exclusive_bytes, sum((holders - 1) * bytes)::BIGINT AS overcount_bytes
FROM files
GROUP BY group_id
