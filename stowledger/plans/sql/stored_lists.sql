-- The inventory's two lists, decoded; null unless the text is a JSON array of objects.
WITH parsed AS (
    SELECT fileset_id, TRY_CAST(source_files AS JSON) AS files, TRY_CAST(locations AS JSON) AS places
    FROM fileset_inventory
)
SELECT fileset_id,
       CASE WHEN json_type(files) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(files, '$[*]'))
            THEN from_json(files, '[{"name": "VARCHAR", "client_path": "VARCHAR"}]') END AS files,
       CASE WHEN json_type(places) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(places, '$[*]'))
            THEN from_json(places, '[{"project_id": "BIGINT", "project_name": "VARCHAR",
                                      "dataset_id": "BIGINT", "dataset_name": "VARCHAR"}]') END AS places
FROM parsed
