-- The row rules that each inventory row breaks.
WITH outcomes AS (
    SELECT fileset_id,
           unnest([1, 2, 3, 4, 5, 6]) AS rule_order,
           unnest(['negative_size', 'negative_file_count', 'negative_image_count', 'too_many_uncontained',
                   'source_files_not_array', 'locations_not_array']) AS rule,
           unnest([total_bytes >= 0, source_file_count >= 0, image_count >= 0, uncontained_image_count <= image_count,
                   json_type(TRY_CAST(source_files AS JSON)) = 'ARRAY',
                   json_type(TRY_CAST(locations AS JSON)) = 'ARRAY']) AS holds
    FROM fileset_inventory
)
SELECT fileset_id, rule_order, rule, rule_order = min(rule_order) OVER (PARTITION BY fileset_id) AS is_first
FROM outcomes
WHERE holds IS NOT TRUE
