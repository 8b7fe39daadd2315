-- One statement per group and owner of the active inventory rows.
-- uses: stored_lists
SELECT group_id, owner_id, first(username ORDER BY last_seen_at DESC NULLS LAST, fileset_id DESC) AS username,
       count(*) AS filesets, coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes,
       first(fileset_id ORDER BY coalesce(total_bytes, 0) DESC, fileset_id) AS largest_fileset_id,
       list_unique([place.project_id FOR place IN flatten(list(places))])::BIGINT AS projects,
       list_unique([place.dataset_id FOR place IN flatten(list(places))])::BIGINT AS datasets
FROM fileset_inventory JOIN stored_lists USING (fileset_id)
WHERE deleted_at IS NULL
GROUP BY group_id, owner_id
