-- The levels that each group's distinct files reach.
-- uses: held_files, fileset_attribution
WITH used AS (
    SELECT group_id, group_name, sum(size_bytes) AS bytes
    FROM (SELECT DISTINCT group_id, group_name, originalfile_id, size_bytes
          FROM held_files JOIN fileset_attribution USING (fileset_id))
    WHERE group_id IS NOT NULL AND size_bytes > 0
    GROUP BY ALL
)
SELECT group_id, quota_bytes, group_name
FROM used
JOIN (VALUES (10000000000), (100000000000), (1000000000000), (10000000000000)) levels(quota_bytes)
    ON bytes >= quota_bytes
