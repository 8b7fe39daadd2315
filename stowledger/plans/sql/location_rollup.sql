-- Each fileset id's locations as one ordered list.
-- uses: fileset_locations
SELECT fileset_id,
       to_json(list(struct_pack(project_id, project_name, dataset_id, dataset_name)
                    ORDER BY project_id NULLS LAST, dataset_id))::VARCHAR AS locations
FROM fileset_locations
GROUP BY fileset_id
