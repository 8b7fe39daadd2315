-- The snapshot summed per owner within a group, per group and in total.
-- uses: fileset_snapshot
SELECT ['owner', 'group', 'total'][1 + grouping(group_id) + grouping(owner_id)] AS level,
       group_id, owner_id, group_name, username, count(*) AS filesets,
       coalesce(sum(source_file_count), 0)::BIGINT AS source_files, coalesce(sum(image_count), 0)::BIGINT AS images,
       coalesce(sum(uncontained_image_count), 0)::BIGINT AS uncontained_images,
       coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes
FROM fileset_snapshot
GROUP BY GROUPING SETS ((group_id, group_name, owner_id, username), (group_id, group_name), ())
